WITH ${sightings},
ends AS (
    SELECT subreddit, day,
        (epoch_us(last_value(arrival_ts) OVER history) - epoch_us(arrival_ts)) / 1e6 AS seconds,
        last_value(score) OVER history - score AS score_gain,
        last_value(num_comments) OVER history - num_comments AS comment_gain
    FROM sightings
    WINDOW history AS (
        PARTITION BY id ORDER BY arrival_ts, partition_id, record_offset
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
    )
    QUALIFY row_number() OVER history = 1
)
SELECT subreddit, day, count(*) AS posts, count(*) FILTER (seconds > 0) AS seen_again,
    avg(seconds) FILTER (seconds > 0) AS mean_seconds_watched,
    avg(score_gain) FILTER (seconds > 0) AS mean_score_gain,
    avg(comment_gain) FILTER (seconds > 0) AS mean_comment_gain
FROM ends WHERE subreddit IS NOT NULL GROUP BY subreddit, day
