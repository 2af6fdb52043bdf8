SELECT customer_id, CAST(count(*) AS BIGINT) AS total_tickets,
    CAST(count(*) FILTER (WHERE status = 'Resolved') AS BIGINT) AS resolved_tickets,
    CAST(count(*) FILTER (WHERE status = 'Resolved' AND overall_sla_met = 0) AS BIGINT) AS breached_tickets,
    CAST(count(*) FILTER (WHERE status = 'Resolved' AND is_reopened = 1) AS BIGINT) AS reopened_tickets,
    round_even((avg(csat_score) FILTER (WHERE status = 'Resolved')) * 100, 0) / 100 AS avg_csat
FROM clean_tickets WHERE customer_id IS NOT NULL GROUP BY customer_id
