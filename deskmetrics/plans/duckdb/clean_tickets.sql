SELECT * FROM clean_tickets
