WITH ${archived_posts},
counts AS (SELECT window_start, author, count(author) AS times FROM posts GROUP BY ALL),
leaders AS (SELECT * FROM counts QUALIFY times = max(times) OVER (PARTITION BY window_start))
SELECT window_start, min(author) AS most_frequent_author, max(times) AS author_posts, count(author) AS tied_authors
FROM leaders GROUP BY window_start
