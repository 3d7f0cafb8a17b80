WITH ${archived_posts},
ends AS (
    SELECT subreddit, window_start,
        first(subreddit_subscribers ORDER BY arrival_ts, partition_id, record_offset) AS first_subscribers,
        last(subreddit_subscribers ORDER BY arrival_ts, partition_id, record_offset) AS last_subscribers
    FROM posts WHERE subreddit IS NOT NULL AND subreddit_subscribers > 0 GROUP BY ALL
)
SELECT *, last_subscribers - first_subscribers AS net_change,
    last_subscribers - lag(last_subscribers) OVER (PARTITION BY subreddit ORDER BY window_start)
        AS change_since_previous
FROM ends
