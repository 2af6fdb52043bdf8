SELECT created_week, CAST(count(*) AS BIGINT) AS ticket_volume FROM clean_tickets GROUP BY created_week ORDER BY created_week
