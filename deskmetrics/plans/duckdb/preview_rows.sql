SELECT * FROM clean_tickets ORDER BY ticket_id LIMIT 5
