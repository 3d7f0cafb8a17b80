WITH ${archived_posts},
${title_tokens},
top_words AS (
    SELECT subreddit, window_start, first(word ORDER BY times DESC, word) AS word
    FROM (SELECT subreddit, window_start, word, count(*) AS times FROM tokens GROUP BY ALL) GROUP BY ALL
),
counted AS (
    SELECT *,
        count(author) OVER (PARTITION BY subreddit, window_start, author) AS author_posts,
        count(domain) OVER (PARTITION BY subreddit, window_start, domain) AS domain_posts
    FROM posts WHERE subreddit IS NOT NULL
),
totals AS (
    SELECT subreddit, window_start, count(*) AS posts,
        count(*) FILTER (over_18) AS adult, count(*) FILTER (is_original_content) AS original,
        first(author ORDER BY author_posts DESC, author) AS author,
        first(domain ORDER BY domain_posts DESC, domain) AS domain,
        list(created_utc ORDER BY created_utc DESC) FILTER (created_utc > 0 AND isfinite(created_utc)) AS created,
        max(subreddit_subscribers) AS highest, min(subreddit_subscribers) AS lowest
    FROM counted GROUP BY subreddit, window_start
)
SELECT subreddit, window_start, posts, word AS most_popular_word_in_title,
    adult / posts * 100 AS percentage_18plus, original / posts * 100 AS percentage_original_content,
    author AS most_frequent_author, domain AS most_frequent_domain,
    coalesce(floor((created[1] - created[2]) / 60), 0)::BIGINT AS minutes_since_last_post,
    CASE WHEN highest > 0 AND lowest <> 0 THEN highest - lowest ELSE 0 END AS subscribers_since_last_stream
FROM totals LEFT JOIN top_words USING (subreddit, window_start)
