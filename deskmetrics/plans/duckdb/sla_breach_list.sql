SELECT ticket_id, priority, assigned_team, category,
    greatest(first_response_minutes - first_response_target_min, 0.0) AS response_over_min,
    greatest(resolution_hours - resolution_target_hours, 0.0) AS resolution_over_hours
FROM clean_tickets WHERE status = 'Resolved' AND overall_sla_met = 0
