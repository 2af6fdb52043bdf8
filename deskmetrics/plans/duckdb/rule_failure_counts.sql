WITH codes AS (
    SELECT * FROM (VALUES (1, 'missing_ticket_id'), (2, 'invalid_created_at'), (3, 'invalid_priority'),
        (4, 'invalid_status'), (5, 'invalid_first_response'), (6, 'missing_resolved_at'), (7, 'resolved_before_created')) v(i, rule)
)
SELECT rule,
    CAST((SELECT count(*) FROM checked WHERE contains(rejection_reason, rule || ';')) AS BIGINT) AS failed_rows,
    CAST((SELECT count(*) FROM checked WHERE length(rejection_reason) - length(replace(rejection_reason, ';', '')) >= 2) AS BIGINT) AS multi_reason_rows
FROM codes ORDER BY i
