WITH w AS (
    SELECT created_week, CAST(left(created_week, 10) AS DATE) AS s, count(*) AS v FROM clean_tickets GROUP BY ALL
)
SELECT a.created_week, CAST(a.v AS BIGINT) AS ticket_volume, CAST(b.v AS BIGINT) AS prev_week_volume,
    round_even((100.0 * (a.v - b.v) / b.v) * 100, 0) / 100 AS change_pct
FROM w a LEFT JOIN w b ON b.s = a.s - 7 ORDER BY a.created_week
