SELECT created_month, assigned_team, CAST(count(*) AS BIGINT) AS total_tickets,
    round_even((avg(overall_sla_met) FILTER (WHERE status = 'Resolved')) * 10000, 0) / 100 AS sla_compliance,
    round_even((avg(resolution_hours) FILTER (WHERE status = 'Resolved')) * 100, 0) / 100 AS avg_resolution_hours
FROM report_tickets WHERE assigned_team IS NOT NULL GROUP BY created_month, assigned_team ORDER BY created_month, assigned_team
