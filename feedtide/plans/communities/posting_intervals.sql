WITH ${archived_posts},
gaps AS (
    SELECT subreddit, created_utc - lag(created_utc) OVER (PARTITION BY subreddit ORDER BY created_utc) AS gap
    FROM posts WHERE subreddit IS NOT NULL AND created_utc > 0 AND isfinite(created_utc)
)
SELECT subreddit, count(*) AS intervals, count(*) FILTER (gap < 60) AS under_a_minute, avg(gap) AS mean_seconds,
    quantile_cont(gap, 0.5) AS median_seconds, quantile_cont(gap, 0.9) AS p90_seconds, max(gap) AS max_seconds
FROM gaps WHERE gap IS NOT NULL GROUP BY subreddit
