WITH span AS (SELECT min(CAST(created_at AS DATE)) AS a, max(CAST(created_at AS DATE)) AS b FROM clean_tickets),
days AS (SELECT CAST(unnest(generate_series(a, b, INTERVAL 1 DAY)) AS DATE) AS d FROM span)
SELECT strftime(d, '%Y-%m-%d') AS open_date,
    CAST((SELECT count(*) FROM clean_tickets c WHERE c.created_at < d + 1
        AND NOT (c.status = 'Resolved' AND c.resolved_at < d + 1)) AS BIGINT) AS open_tickets
FROM days ORDER BY open_date
