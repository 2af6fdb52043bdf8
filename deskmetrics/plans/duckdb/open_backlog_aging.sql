WITH a AS (SELECT max(exported_at) AS as_of FROM ticket_exports),
b AS (
    SELECT priority, created_at, date_diff('microsecond', created_at, as_of) / 3600e6 AS age
    FROM clean_tickets, a WHERE status IN ('Open', 'Pending')
)
SELECT priority, CASE WHEN age < 24 THEN '<1d' WHEN age < 72 THEN '1-3d' WHEN age < 168 THEN '3-7d'
    WHEN age < 720 THEN '7-30d' ELSE '>=30d' END AS age_band,
    CAST(count(*) AS BIGINT) AS tickets, min(created_at) AS oldest_created_at
FROM b GROUP BY ALL ORDER BY priority, age_band
