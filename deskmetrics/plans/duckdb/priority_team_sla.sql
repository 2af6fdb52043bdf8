SELECT priority, assigned_team, CAST(count(*) AS BIGINT) AS total_tickets,
    CAST(count(*) FILTER (WHERE status = 'Resolved') AS BIGINT) AS resolved_tickets,
    round_even((avg(overall_sla_met) FILTER (WHERE status = 'Resolved')) * 10000, 0) / 100 AS sla_compliance
FROM report_tickets WHERE priority IS NOT NULL AND assigned_team IS NOT NULL
GROUP BY priority, assigned_team ORDER BY priority, assigned_team
