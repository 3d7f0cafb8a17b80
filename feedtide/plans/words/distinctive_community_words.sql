WITH ${archived_posts},
${title_words},
counts AS (SELECT subreddit, word, count(DISTINCT id) AS posts FROM words WHERE subreddit IS NOT NULL GROUP BY ALL),
weighted AS (
    SELECT *, (sum(posts) OVER (PARTITION BY word))::BIGINT AS all_posts, posts * posts / all_posts AS weight
    FROM counts
)
SELECT subreddit, (row_number() OVER (PARTITION BY subreddit ORDER BY weight DESC, word))::INT AS word_rank,
    word, posts, all_posts, weight
FROM weighted QUALIFY word_rank <= 10
