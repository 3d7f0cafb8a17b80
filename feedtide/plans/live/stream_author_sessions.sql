WITH ${archived_posts},
marked AS (
    SELECT *,
        arrival_ts > lag(arrival_ts) OVER (PARTITION BY author ORDER BY arrival_ts) + INTERVAL 1800 SECOND AS opens
    FROM posts WHERE author <> '[deleted]'
)
SELECT author, min(arrival_ts) AS session_start, max(arrival_ts) AS session_end, count(*) AS posts,
    count(DISTINCT subreddit) AS communities, count(DISTINCT domain) AS domains
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY author ORDER BY arrival_ts) AS number FROM marked)
GROUP BY author, number
