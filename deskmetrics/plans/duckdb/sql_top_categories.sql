SELECT category, CAST(count(*) AS BIGINT) AS ticket_count FROM report_tickets GROUP BY category ORDER BY ticket_count DESC, category ASC NULLS FIRST LIMIT 10
