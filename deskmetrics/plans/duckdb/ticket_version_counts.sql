WITH v AS (
    SELECT ticket_id, updated_at, status,
        count(*) OVER (PARTITION BY ticket_id) AS n,
        row_number() OVER (PARTITION BY ticket_id ORDER BY updated_at DESC NULLS FIRST, p_exp DESC, p_file DESC, p_line DESC) AS rk
    FROM checked WHERE rejection_reason = ''
)
SELECT ticket_id, CAST(n AS BIGINT) AS valid_versions, CAST(n - 1 AS BIGINT) AS superseded,
    updated_at AS kept_updated_at, status AS kept_status
FROM v WHERE rk = 1
