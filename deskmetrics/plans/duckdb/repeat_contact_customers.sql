WITH s AS (
    SELECT customer_id, created_at,
        lag(created_at) OVER (PARTITION BY customer_id ORDER BY created_at) AS prev
    FROM clean_tickets WHERE customer_id IS NOT NULL
),
c AS (
    SELECT customer_id, CAST(count(*) AS BIGINT) AS tickets,
        CAST(count(*) FILTER (WHERE prev IS NOT NULL AND created_at - prev <= INTERVAL 168 HOUR) AS BIGINT) AS repeat_tickets,
        min(created_at) AS first_created_at
    FROM s GROUP BY customer_id
)
SELECT * FROM c WHERE repeat_tickets > 0
