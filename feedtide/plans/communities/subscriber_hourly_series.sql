WITH readings AS (
    SELECT subreddit, floor(epoch(arrival_ts) / 3600)::BIGINT AS hour,
        last(subreddit_subscribers ORDER BY arrival_ts, partition_id, record_offset) AS reading
    FROM post_sightings WHERE subreddit IS NOT NULL AND subreddit_subscribers > 0 GROUP BY ALL
),
calendar AS (SELECT subreddit, unnest(generate_series(min(hour), max(hour))) AS hour FROM readings GROUP BY subreddit),
filled AS (
    SELECT *, last_value(reading IGNORE NULLS) OVER (PARTITION BY subreddit ORDER BY hour) AS subscribers
    FROM calendar LEFT JOIN readings USING (subreddit, hour)
)
SELECT subreddit, to_timestamp(hour * 3600) AS hour_start, subscribers, reading IS NULL AS carried,
    subscribers - lag(subscribers) OVER (PARTITION BY subreddit ORDER BY hour) AS hourly_change
FROM filled
