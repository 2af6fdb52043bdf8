SELECT priority, CAST(count(*) AS BIGINT) AS resolved_tickets,
    quantile_cont(resolution_hours, 0.5) AS p50, quantile_cont(resolution_hours, 0.9) AS p90,
    quantile_cont(resolution_hours, 0.99) AS p99
FROM clean_tickets WHERE status = 'Resolved' GROUP BY priority ORDER BY priority
