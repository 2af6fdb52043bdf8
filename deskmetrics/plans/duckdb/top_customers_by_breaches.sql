SELECT customer_id,
    CAST(count(*) FILTER (WHERE status = 'Resolved' AND overall_sla_met = 0) AS BIGINT) AS breached_tickets,
    CAST(count(*) FILTER (WHERE status = 'Resolved') AS BIGINT) AS resolved_tickets
FROM clean_tickets WHERE customer_id IS NOT NULL GROUP BY customer_id
ORDER BY breached_tickets DESC, customer_id LIMIT 20
