SELECT category,
    CAST(count(*) AS BIGINT) AS total_tickets,
    round_even((avg(overall_sla_met) FILTER (WHERE status = 'Resolved')) * 10000, 0) / 100 AS sla_compliance,
    round_even((avg(resolution_hours) FILTER (WHERE status = 'Resolved')) * 100, 0) / 100 AS avg_resolution_hours,
    round_even((avg(csat_score) FILTER (WHERE status = 'Resolved')) * 100, 0) / 100 AS avg_csat
FROM report_tickets WHERE category IS NOT NULL
GROUP BY category ORDER BY total_tickets DESC, category
