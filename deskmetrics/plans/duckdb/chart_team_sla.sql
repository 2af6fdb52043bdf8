SELECT assigned_team, round_even((avg(overall_sla_met) FILTER (WHERE status = 'Resolved')) * 10000, 0) / 100 AS sla_compliance FROM report_tickets WHERE assigned_team IS NOT NULL GROUP BY assigned_team ORDER BY sla_compliance ASC NULLS LAST, assigned_team
