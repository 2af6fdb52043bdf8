SELECT priority, CAST(count(*) AS BIGINT) AS tickets,
    quantile_cont(first_response_minutes, 0.5) AS p50, quantile_cont(first_response_minutes, 0.9) AS p90,
    round_even((avg(first_response_sla_met)) * 10000, 0) / 100 AS within_target_pct
FROM clean_tickets GROUP BY priority ORDER BY priority
