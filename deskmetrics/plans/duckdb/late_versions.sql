WITH t AS (
    SELECT DISTINCT ON (export_file, line_no) ticket_id, export_file, line_no, exported_at,
        try_strptime(regexp_replace(updated_at, '^\s+|\s+$', '', 'g'), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M', '%Y-%m-%d']) AS updated_at
    FROM scan
)
SELECT * FROM (
    SELECT a.ticket_id, a.export_file, a.line_no, a.updated_at,
        (SELECT max(b.updated_at) FROM t b WHERE b.ticket_id = a.ticket_id AND b.exported_at < a.exported_at) AS seen_updated_at
    FROM t a WHERE a.ticket_id IS NOT NULL AND a.updated_at IS NOT NULL
) WHERE updated_at < seen_updated_at
