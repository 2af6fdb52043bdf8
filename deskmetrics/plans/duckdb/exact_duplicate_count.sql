SELECT CAST(count(*) AS BIGINT) AS raw_rows,
    CAST((SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (export_file, line_no, exported_at) FROM scan)) AS BIGINT) AS distinct_rows,
    CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (export_file, line_no, exported_at) FROM scan)) AS BIGINT) AS exact_duplicates
FROM scan
