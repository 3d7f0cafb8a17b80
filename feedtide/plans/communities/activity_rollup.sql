WITH ${archived_posts},
levels AS (
    SELECT 'community_day' AS level, * FROM posts WHERE subreddit IS NOT NULL
    UNION ALL SELECT 'community', * REPLACE (NULL AS day) FROM posts WHERE subreddit IS NOT NULL
    UNION ALL SELECT 'day', * REPLACE (NULL AS subreddit) FROM posts
    UNION ALL SELECT 'all', * REPLACE (NULL AS subreddit, NULL AS day) FROM posts
)
SELECT level, subreddit, day, count(*) AS posts, count(DISTINCT author) AS authors, count(DISTINCT domain) AS domains,
    count(*) FILTER (over_18) / count(*) * 100 AS percentage_18plus,
    count(*) FILTER (is_original_content) / count(*) * 100 AS percentage_original_content
FROM levels GROUP BY ALL
