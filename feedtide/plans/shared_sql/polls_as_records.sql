records AS (
    SELECT polled_at AS arrival_ts, 0 AS partition_id, poll_id AS record_offset, body AS record_value, subreddit
    FROM poll_responses
)
