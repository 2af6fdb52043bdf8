SELECT channel, CAST(count(*) AS BIGINT) AS total_tickets,
    round_even((avg(first_response_minutes)) * 100, 0) / 100 AS avg_first_response_min,
    round_even((avg(overall_sla_met) FILTER (WHERE status = 'Resolved')) * 10000, 0) / 100 AS sla_compliance,
    round_even((avg(csat_score) FILTER (WHERE status = 'Resolved')) * 100, 0) / 100 AS avg_csat
FROM clean_tickets GROUP BY channel ORDER BY channel NULLS FIRST
