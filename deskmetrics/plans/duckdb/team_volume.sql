SELECT assigned_team, CAST(count(*) AS BIGINT) AS total_tickets FROM report_tickets WHERE assigned_team IS NOT NULL GROUP BY assigned_team ORDER BY total_tickets DESC, assigned_team
