SELECT assigned_team, round_even((avg(overall_sla_met)) * 10000, 0) / 100 AS sla_compliance FROM report_tickets WHERE assigned_team IS NOT NULL AND status = 'Resolved' GROUP BY assigned_team ORDER BY sla_compliance, assigned_team
