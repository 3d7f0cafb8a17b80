WITH ${archived_posts},
spread AS (
    SELECT * REPLACE (window_start - to_seconds(500 * back) AS window_start)
    FROM (SELECT *, unnest(range(7)) AS back FROM posts WHERE subreddit IS NOT NULL)
)
SELECT subreddit, window_start, window_start + INTERVAL 3500 SECOND AS window_end, count(*) AS posts,
    count(*) FILTER (over_18) / count(*) * 100 AS percentage_18plus,
    count(*) FILTER (is_original_content) / count(*) * 100 AS percentage_original_content,
    first(domain ORDER BY times DESC, domain) AS most_frequent_domain
FROM (SELECT *, count(domain) OVER (PARTITION BY subreddit, window_start, domain) AS times FROM spread)
GROUP BY subreddit, window_start
