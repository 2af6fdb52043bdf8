SELECT source_system, CAST(count(*) AS BIGINT) AS total_tickets,
    CAST(count(*) FILTER (WHERE status = 'Resolved') AS BIGINT) AS resolved_tickets,
    round_even((avg(overall_sla_met) FILTER (WHERE status = 'Resolved')) * 10000, 0) / 100 AS sla_compliance,
    round_even((avg(resolution_hours) FILTER (WHERE status = 'Resolved')) * 100, 0) / 100 AS avg_resolution_hours,
    round_even((avg(is_reopened) FILTER (WHERE status = 'Resolved')) * 10000, 0) / 100 AS reopen_rate
FROM clean_tickets GROUP BY source_system ORDER BY source_system NULLS FIRST
