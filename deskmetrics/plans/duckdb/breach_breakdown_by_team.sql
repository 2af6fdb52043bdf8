SELECT assigned_team, CAST(count(*) AS BIGINT) AS resolved_tickets,
    CAST(count(*) FILTER (WHERE first_response_sla_met = 0 AND resolution_sla_met = 1) AS BIGINT) AS response_only,
    CAST(count(*) FILTER (WHERE first_response_sla_met = 1 AND resolution_sla_met = 0) AS BIGINT) AS resolution_only,
    CAST(count(*) FILTER (WHERE first_response_sla_met = 0 AND resolution_sla_met = 0) AS BIGINT) AS both_missed,
    CAST(count(*) FILTER (WHERE first_response_sla_met = 1 AND resolution_sla_met = 1) AS BIGINT) AS met
FROM report_tickets WHERE status = 'Resolved' AND assigned_team IS NOT NULL GROUP BY assigned_team ORDER BY assigned_team
