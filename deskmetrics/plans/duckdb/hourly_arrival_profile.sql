SELECT CAST(isodow(created_at) AS INTEGER) AS weekday, CAST(hour(created_at) AS INTEGER) AS hour,
    CAST(count(*) AS BIGINT) AS tickets,
    round_even((100.0 * count(*) / sum(count(*)) OVER ()) * 100, 0) / 100 AS share_pct
FROM clean_tickets GROUP BY ALL ORDER BY weekday, hour
