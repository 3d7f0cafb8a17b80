WITH ${sightings}
SELECT id, arrival_ts, partition_id, record_offset, title, subreddit_subscribers
FROM sightings
WINDOW history AS (PARTITION BY id ORDER BY arrival_ts, partition_id, record_offset)
QUALIFY coalesce(arrival_ts > lag(arrival_ts) OVER history + INTERVAL 3600 SECOND, true)
