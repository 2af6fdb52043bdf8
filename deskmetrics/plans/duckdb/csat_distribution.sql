SELECT assigned_team, csat_score, CAST(count(*) AS BIGINT) AS tickets,
    round_even((100.0 * count(*) / sum(count(*)) OVER (PARTITION BY assigned_team)) * 100, 0) / 100 AS share_pct
FROM report_tickets WHERE status = 'Resolved' AND csat_score IS NOT NULL AND assigned_team IS NOT NULL
GROUP BY assigned_team, csat_score ORDER BY assigned_team, csat_score
