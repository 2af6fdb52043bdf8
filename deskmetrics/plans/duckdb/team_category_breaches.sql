SELECT assigned_team, category, CAST(count(*) AS BIGINT) AS resolved_tickets,
    CAST(count(*) FILTER (WHERE overall_sla_met = 0) AS BIGINT) AS breached_tickets,
    round_even((100.0 * count(*) FILTER (WHERE overall_sla_met = 0) / count(*)) * 100, 0) / 100 AS breach_rate_pct
FROM report_tickets WHERE status = 'Resolved' AND assigned_team IS NOT NULL AND category IS NOT NULL
GROUP BY assigned_team, category ORDER BY breached_tickets DESC, assigned_team, category
