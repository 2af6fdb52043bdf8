import random

import numpy as np
import pytest
import xxhash

from deskmetrics.llm import components, simhash
from tests.llm.helpers import DOCUMENTS, by_id, documents


def groups(n, links):
    """The smallest member of each component, by repeated relabelling."""
    label = list(range(n))
    for _ in range(n):
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    return label


def direct_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", [None, "", "One", "a b c", "A b C d", "é Ñ x\x1cy z\n\nw  v", "to be or not to be or not to be"])
def test_fingerprint_is_the_majority_of_shingle_hashes(text):
    assert simhash.fingerprint(None if text is None else text.encode(), 4) == direct_fingerprint(text)


@pytest.mark.parametrize("distance", [0, 1, 4])
def test_trie_join_finds_all_close_values(distance, monkeypatch):
    monkeypatch.setattr(simhash, "FRONTIER", 50)
    rng = random.Random(distance)
    values = {rng.getrandbits(64) for _ in range(60)}
    for v in list(values)[:20]:
        for _ in range(8):
            near = v
            for bit in rng.sample(range(60), rng.randint(1, 5)):
                near ^= 1 << bit
            values.add(near)
    values = sorted(values)
    links = [(i, j) for i in range(len(values)) for j in range(i) if values[i] >> 60 == values[j] >> 60 and (values[i] ^ values[j]).bit_count() <= distance]
    assert simhash.trie_links(np.array(values, dtype=np.uint64), 4, distance).tolist() == groups(len(values), links)


def test_components_same_as_comparing_all_pairs(spark):
    rng = random.Random(2)
    bases = [[rng.choice("abcdefghijklmnop") * rng.randint(1, 3) for _ in range(150)] for _ in range(6)]
    texts = []
    for base in bases:
        for _ in range(12):
            copy = list(base)
            for _ in range(rng.randint(0, 6)):
                copy[rng.randrange(len(copy))] = "new"
            texts.append(" ".join(copy))
    texts += [None, "", " \n", "short one", "Short ONE"]
    marks = [direct_fingerprint(t) for t in texts]
    links = [(i, j) for i in range(len(texts)) for j in range(i) if (marks[i] ^ marks[j]).bit_count() <= 4]
    expected = groups(len(texts), links)
    docs = documents(spark, texts).selectExpr("*", "1 as component_id", "2 as node")
    rows = by_id(simhash.near_duplicates(docs))
    assert [(rows[i].fingerprint, rows[i].component_id) for i in range(len(texts))] == [(f"{m:016x}", c) for m, c in zip(marks, expected)]
    kept = simhash.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(expected))


def test_odd_rows(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], DOCUMENTS)).count() == 0
    rows = [(None, "a b", "en", "s", 3), (5, "a b", "en", "s", 3), (5, "a b", "en", "s", 3), (7, "a b", None, None, None)]
    docs = spark.createDataFrame(rows, DOCUMENTS)
    assert {r.component_id for r in simhash.near_duplicates(docs).collect()} == {5}
    assert sorted(str(r.doc_id) for r in simhash.keep_one_of_each_group(docs).collect()) == ["5", "5", "None"]


def test_long_chains_become_one_component(spark):
    links = [(i, i + 1) for i in range(0, 300)] + [(1000, 1001), (7, 7), (None, 3)]
    random.Random(1).shuffle(links)
    found = by_id(components.connected_components(spark.createDataFrame(links, "a long, b long")), "node")
    assert len(found) == 303
    assert {r.component for i, r in found.items() if i < 1000} == {0} and found[1001].component == 1000
