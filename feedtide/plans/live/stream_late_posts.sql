WITH ${archived_posts}
SELECT id, subreddit, arrival_ts, created_utc, max(created_utc) OVER earlier AS frontier_utc,
    frontier_utc - created_utc AS seconds_behind
FROM posts WHERE subreddit IS NOT NULL AND created_utc > 0 AND isfinite(created_utc)
WINDOW earlier AS (
    PARTITION BY subreddit ORDER BY arrival_ts, partition_id, record_offset
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
QUALIFY seconds_behind > 500
