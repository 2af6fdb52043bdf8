WITH k AS (
    SELECT
        CAST(count(*) AS DOUBLE) AS total,
        CAST(count(*) FILTER (WHERE status = 'Resolved') AS DOUBLE) AS resolved,
        CAST(count(*) FILTER (WHERE status IN ('Open', 'Pending')) AS DOUBLE) AS backlog,
        round_even((avg(overall_sla_met) FILTER (WHERE status = 'Resolved')) * 10000, 0) / 100 AS sla,
        round_even((avg(first_response_minutes)) * 100, 0) / 100 AS response,
        round_even((median(resolution_hours) FILTER (WHERE status = 'Resolved')) * 100, 0) / 100 AS med,
        round_even((avg(csat_score) FILTER (WHERE status = 'Resolved')) * 100, 0) / 100 AS csat,
        round_even((avg(is_reopened) FILTER (WHERE status = 'Resolved')) * 10000, 0) / 100 AS reopen
    FROM clean_tickets
)
SELECT metric, value FROM (
    SELECT 1 AS i, 'Total Tickets' AS metric, total AS value FROM k
    UNION ALL SELECT 2, 'Resolved Tickets', resolved FROM k
    UNION ALL SELECT 3, 'Open + Pending Tickets', backlog FROM k
    UNION ALL SELECT 4, 'SLA Compliance %', sla FROM k
    UNION ALL SELECT 5, 'Avg First Response Minutes', response FROM k
    UNION ALL SELECT 6, 'Median Resolution Hours', med FROM k
    UNION ALL SELECT 7, 'Average CSAT', csat FROM k
    UNION ALL SELECT 8, 'Reopen Rate %', reopen FROM k
) ORDER BY i
