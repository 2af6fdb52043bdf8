WITH days AS (
    SELECT assigned_team, CAST(created_date AS DATE) AS d, count(*) AS n, sum(overall_sla_met) AS met
    FROM report_tickets WHERE status = 'Resolved' AND assigned_team IS NOT NULL GROUP BY ALL
)
SELECT a.assigned_team, strftime(a.d, '%Y-%m-%d') AS created_date, CAST(sum(b.n) AS BIGINT) AS window_resolved,
    round_even((sum(b.met) / sum(b.n)) * 10000, 0) / 100 AS window_sla
FROM days a JOIN days b ON a.assigned_team = b.assigned_team AND b.d BETWEEN a.d - 6 AND a.d
GROUP BY a.assigned_team, a.d ORDER BY a.assigned_team, created_date
