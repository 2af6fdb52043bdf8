import corpus_pipeline


def test_stages_pass_on_documents_and_end_in_tokens(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    ids = {r.doc_id for r in docs.select("doc_id").collect()}
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns
        docs = kept.persist()
        left = {r.doc_id for r in docs.select("doc_id").collect()}
        assert left <= ids and len(left) > 50
        ids = left
    encoded = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert {r.doc_id for r in encoded.where("restored").select("doc_id").collect()} == ids
