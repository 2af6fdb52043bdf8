-- uses feed
SELECT * FROM feed_events
