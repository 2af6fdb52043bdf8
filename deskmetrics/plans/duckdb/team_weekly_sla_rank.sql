WITH t AS (
    SELECT created_week, assigned_team, CAST(count(*) AS BIGINT) AS resolved_tickets,
        round_even((avg(overall_sla_met)) * 10000, 0) / 100 AS sla_compliance
    FROM report_tickets WHERE status = 'Resolved' AND assigned_team IS NOT NULL GROUP BY ALL
)
SELECT t.*, CAST(1 + (SELECT count(*) FROM t u WHERE u.created_week = t.created_week AND u.sla_compliance > t.sla_compliance) AS INTEGER) AS sla_rank
FROM t ORDER BY created_week, sla_rank, assigned_team
