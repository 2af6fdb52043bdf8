SELECT * FROM rejected_tickets
