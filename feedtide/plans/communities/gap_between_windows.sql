WITH ${archived_posts}
SELECT subreddit, window_start, max(created_utc) AS newest_created_utc,
    lag(window_start) OVER history AS previous_window_start,
    trunc((max(created_utc) - lag(max(created_utc)) OVER history) / 60)::BIGINT AS minutes_since_previous
FROM posts WHERE subreddit IS NOT NULL AND created_utc > 0 AND isfinite(created_utc)
GROUP BY subreddit, window_start
WINDOW history AS (PARTITION BY subreddit ORDER BY window_start)
