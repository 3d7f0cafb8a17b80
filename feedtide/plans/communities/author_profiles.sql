WITH ${archived_posts}
SELECT author, count(*) AS posts, count(DISTINCT subreddit) AS communities, count(DISTINCT day) AS active_days,
    min(arrival_ts) AS first_seen, max(arrival_ts) AS last_seen,
    first(domain ORDER BY times DESC, domain) AS top_domain,
    count(*) FILTER (over_18) / count(*) * 100 AS percentage_18plus,
    count(*) FILTER (is_original_content) / count(*) * 100 AS percentage_original_content
FROM (SELECT *, count(domain) OVER (PARTITION BY author, domain) AS times FROM posts WHERE author IS NOT NULL)
GROUP BY author
