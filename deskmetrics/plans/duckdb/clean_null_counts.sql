UNPIVOT (SELECT
    count(*) - count(ticket_id) AS ticket_id, count(*) - count(created_at) AS created_at,
    count(*) - count(resolved_at) AS resolved_at, count(*) - count(updated_at) AS updated_at,
    count(*) - count(customer_id) AS customer_id, count(*) - count(channel) AS channel,
    count(*) - count(priority) AS priority, count(*) - count(category) AS category,
    count(*) - count(assigned_team) AS assigned_team, count(*) - count(status) AS status,
    count(*) - count(first_response_minutes) AS first_response_minutes, count(*) - count(csat_score) AS csat_score,
    count(*) - count(reopened_count) AS reopened_count, count(*) - count(source_system) AS source_system,
    count(*) - count(first_response_target_min) AS first_response_target_min,
    count(*) - count(resolution_target_hours) AS resolution_target_hours,
    count(*) - count(resolution_hours) AS resolution_hours,
    count(*) - count(first_response_sla_met) AS first_response_sla_met,
    count(*) - count(resolution_sla_met) AS resolution_sla_met, count(*) - count(overall_sla_met) AS overall_sla_met,
    count(*) - count(is_reopened) AS is_reopened, count(*) - count(created_date) AS created_date,
    count(*) - count(created_month) AS created_month, count(*) - count(created_week) AS created_week
FROM clean_tickets) ON COLUMNS(*) INTO NAME column_name VALUE null_count
