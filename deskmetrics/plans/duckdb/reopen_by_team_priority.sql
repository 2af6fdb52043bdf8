SELECT assigned_team, priority, CAST(count(*) AS BIGINT) AS resolved_tickets,
    CAST(count(*) FILTER (WHERE is_reopened = 1) AS BIGINT) AS reopened_tickets,
    round_even((100.0 * count(*) FILTER (WHERE is_reopened = 1) / count(*)) * 100, 0) / 100 AS reopen_rate
FROM report_tickets WHERE status = 'Resolved' AND assigned_team IS NOT NULL GROUP BY assigned_team, priority ORDER BY assigned_team, priority
