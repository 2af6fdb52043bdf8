SELECT assigned_team,
    CAST(count(*) AS BIGINT) AS total_tickets,
    CAST(count(*) FILTER (WHERE status = 'Resolved') AS BIGINT) AS resolved_tickets,
    round_even((avg(first_response_minutes)) * 100, 0) / 100 AS avg_first_response_min,
    round_even((avg(overall_sla_met) FILTER (WHERE status = 'Resolved')) * 10000, 0) / 100 AS sla_compliance,
    round_even((avg(resolution_hours) FILTER (WHERE status = 'Resolved')) * 100, 0) / 100 AS avg_resolution_hours,
    round_even((avg(csat_score) FILTER (WHERE status = 'Resolved')) * 100, 0) / 100 AS avg_csat,
    round_even((avg(is_reopened) FILTER (WHERE status = 'Resolved')) * 10000, 0) / 100 AS reopen_rate
FROM report_tickets WHERE assigned_team IS NOT NULL
GROUP BY assigned_team ORDER BY assigned_team
