WITH ${archived_posts},
entries AS (
    SELECT subreddit, 'author' AS field, author AS field_value FROM posts
    UNION ALL SELECT subreddit, 'domain', domain FROM posts
)
SELECT subreddit, field,
    (row_number() OVER (PARTITION BY subreddit, field ORDER BY count(*) DESC, field_value))::INT AS leader_rank,
    field_value, count(*) AS posts
FROM entries WHERE subreddit IS NOT NULL AND field_value IS NOT NULL GROUP BY subreddit, field, field_value
QUALIFY leader_rank <= 10
