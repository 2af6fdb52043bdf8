-- uses feed
WITH firsts AS (
    SELECT min(feed_offset) AS feed_offset FROM ticket_feed GROUP BY ticket_key, payload
)
SELECT date_trunc('hour', t.event_time) AS window_start, CAST(count(*) AS BIGINT) AS events,
    CAST(count(DISTINCT t.ticket_key) AS BIGINT) AS tickets
FROM firsts f JOIN ticket_feed t ON t.feed_offset = f.feed_offset
GROUP BY 1 ORDER BY 1
