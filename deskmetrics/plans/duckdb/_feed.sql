WITH feed_first AS (
    SELECT min(feed_offset) AS feed_offset, ticket_key, payload FROM ticket_feed GROUP BY ticket_key, payload
),
feed_events AS (
    SELECT f.feed_offset, t.feed_partition, t.event_time,
        json_extract_string(f.payload, '$.ticket_id') AS ticket_id,
        json_extract_string(f.payload, '$.created_at') AS created_at,
        json_extract_string(f.payload, '$.resolved_at') AS resolved_at,
        json_extract_string(f.payload, '$.updated_at') AS updated_at,
        json_extract_string(f.payload, '$.customer_id') AS customer_id,
        json_extract_string(f.payload, '$.channel') AS channel,
        json_extract_string(f.payload, '$.priority') AS priority,
        json_extract_string(f.payload, '$.category') AS category,
        json_extract_string(f.payload, '$.assigned_team') AS assigned_team,
        json_extract_string(f.payload, '$.status') AS status,
        json_extract_string(f.payload, '$.first_response_minutes') AS first_response_minutes,
        json_extract_string(f.payload, '$.csat_score') AS csat_score,
        json_extract_string(f.payload, '$.reopened_count') AS reopened_count,
        json_extract_string(f.payload, '$.source_system') AS source_system
    FROM feed_first f JOIN ticket_feed t ON t.feed_offset = f.feed_offset
    WHERE f.payload IS NOT NULL AND json_valid(f.payload) AND json_type(f.payload) = 'OBJECT'
)
