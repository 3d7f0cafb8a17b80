WITH ${archived_posts},
${title_words},
counts AS (SELECT day, word, count(DISTINCT id) AS posts FROM words GROUP BY ALL),
lifts AS (
    SELECT today.*, coalesce(yesterday.posts, 0) AS previous_posts, (today.posts + 1) / (previous_posts + 1) AS lift
    FROM counts AS today LEFT JOIN counts AS yesterday ON yesterday.day = today.day - 1 AND yesterday.word = today.word
    WHERE today.day - 1 IN (SELECT day FROM posts)
)
SELECT day, (row_number() OVER (PARTITION BY day ORDER BY lift DESC, posts DESC, word))::INT AS word_rank,
    word, posts, previous_posts, lift
FROM lifts WHERE posts >= 3 AND lift > 1
QUALIFY word_rank <= 20
