WITH lines AS (
    SELECT export_file, line_no, any_value(exported_at) AS exported_at, count(*) AS copies,
        any_value(to_json(struct_pack(ticket_id := ticket_id, created_at := created_at, resolved_at := resolved_at, updated_at := updated_at, customer_id := customer_id, channel := channel, priority := priority, category := category, assigned_team := assigned_team, status := status, first_response_minutes := first_response_minutes, csat_score := csat_score, reopened_count := reopened_count, source_system := source_system))) AS content_key
    FROM scan GROUP BY export_file, line_no
)
SELECT l.export_file, max(l.exported_at) AS exported_at,
    CAST(sum(l.copies) AS BIGINT) AS lines,
    CAST(sum(l.copies) - count(*) AS BIGINT) AS redelivered_lines,
    CAST(count(*) FILTER (WHERE c.rejection_reason <> '') AS BIGINT) AS invalid_lines,
    CAST(count(*) FILTER (WHERE c.updated_at < l.exported_at - INTERVAL 48 HOUR) AS BIGINT) AS late_lines
FROM lines l JOIN checked c ON c.content_key = l.content_key
GROUP BY l.export_file ORDER BY exported_at, l.export_file
