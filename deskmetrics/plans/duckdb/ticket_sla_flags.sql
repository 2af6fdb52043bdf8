SELECT ticket_id, resolution_hours, first_response_sla_met, resolution_sla_met, overall_sla_met, is_reopened, created_date, created_month, created_week FROM clean_tickets
