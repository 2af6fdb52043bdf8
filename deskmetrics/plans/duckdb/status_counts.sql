SELECT status, CAST(count(*) AS BIGINT) AS tickets FROM clean_tickets GROUP BY status ORDER BY tickets DESC, status
