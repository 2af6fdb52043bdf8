SELECT created_month, CAST(count(*) AS BIGINT) AS ticket_volume FROM report_tickets GROUP BY created_month ORDER BY created_month
