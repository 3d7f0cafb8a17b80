WITH ${archived_posts},
${title_words}
SELECT subreddit, day,
    (row_number() OVER (PARTITION BY subreddit, day ORDER BY count(*) DESC, word))::INT AS word_rank,
    word, count(*) AS occurrences, count(DISTINCT id) AS posts
FROM words WHERE subreddit IS NOT NULL GROUP BY subreddit, day, word
QUALIFY word_rank <= 10
