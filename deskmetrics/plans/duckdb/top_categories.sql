SELECT category, CAST(count(*) AS BIGINT) AS ticket_count FROM report_tickets WHERE category IS NOT NULL GROUP BY category ORDER BY ticket_count DESC, category LIMIT 10
