WITH ${archived_posts},
visits AS (
    SELECT DISTINCT subreddit, window_start, author,
        window_start = min(window_start) OVER (PARTITION BY subreddit, author) AS is_new
    FROM posts WHERE subreddit IS NOT NULL AND author IS NOT NULL
)
SELECT subreddit, window_start, count(*) FILTER (is_new) AS new_authors,
    count(*) FILTER (NOT is_new) AS returning_authors,
    (sum(new_authors) OVER (PARTITION BY subreddit ORDER BY window_start))::BIGINT AS authors_so_far
FROM visits GROUP BY subreddit, window_start
