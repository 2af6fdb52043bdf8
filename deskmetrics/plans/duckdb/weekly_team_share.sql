SELECT created_week, assigned_team, CAST(count(*) AS BIGINT) AS tickets,
    round_even((100.0 * count(*) / sum(count(*)) OVER (PARTITION BY created_week)) * 100, 0) / 100 AS share_pct
FROM report_tickets WHERE assigned_team IS NOT NULL GROUP BY created_week, assigned_team ORDER BY created_week, assigned_team
