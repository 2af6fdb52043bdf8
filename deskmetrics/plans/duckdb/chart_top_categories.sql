SELECT * FROM (SELECT category, CAST(count(*) AS BIGINT) AS total_tickets FROM report_tickets WHERE category IS NOT NULL GROUP BY category ORDER BY total_tickets DESC, category LIMIT 8) ORDER BY total_tickets, category
