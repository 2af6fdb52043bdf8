SELECT created_date, CAST(count(*) AS BIGINT) AS total_tickets,
    CAST(count(*) FILTER (WHERE status = 'Resolved') AS BIGINT) AS resolved_tickets,
    round_even((avg(overall_sla_met) FILTER (WHERE status = 'Resolved')) * 10000, 0) / 100 AS sla_compliance
FROM clean_tickets GROUP BY created_date ORDER BY created_date
