WITH ${sightings},
firsts AS (
    SELECT * EXCLUDE (day) FROM sightings
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY arrival_ts, partition_id, record_offset) = 1
),
-- posts: each post once under its window's day, and once under no day
posts AS (SELECT *, unnest([CAST(timezone('UTC', window_start) AS DATE), NULL]) AS day FROM firsts),
${title_tokens},
value_counts AS (
    SELECT subreddit, day, field, field_value, count(*) AS times
    FROM (
        SELECT subreddit, day, 'word' AS field, word AS field_value FROM tokens
        UNION ALL SELECT subreddit, day, 'author', author FROM posts WHERE author IS NOT NULL
        UNION ALL SELECT subreddit, day, 'domain', domain FROM posts WHERE domain IS NOT NULL
    )
    GROUP BY ALL
),
winners AS (
    SELECT subreddit, day,
        first(field_value ORDER BY times DESC, field_value) FILTER (field = 'word') AS word,
        first(field_value ORDER BY times DESC, field_value) FILTER (field = 'author') AS author,
        first(field_value ORDER BY times DESC, field_value) FILTER (field = 'domain') AS domain
    FROM value_counts GROUP BY subreddit, day
),
totals AS (
    SELECT subreddit, day, count(*) AS posts,
        count(*) FILTER (over_18) AS adult, count(*) FILTER (is_original_content) AS original,
        list(created_utc ORDER BY created_utc DESC) FILTER (created_utc > 0 AND isfinite(created_utc)) AS created,
        max(subreddit_subscribers) AS highest,
        least(
            min(subreddit_subscribers),
            coalesce(first(subreddit_subscribers ORDER BY arrival_ts, partition_id, record_offset), 0)
        ) AS lowest
    FROM posts GROUP BY subreddit, day
)
SELECT totals.subreddit, totals.day, posts, word AS most_popular_word_in_title,
    adult / posts * 100 AS percentage_18plus, original / posts * 100 AS percentage_original_content,
    author AS most_frequent_author, domain AS most_frequent_domain,
    coalesce(floor((created[1]::FLOAT - created[2]::FLOAT)::DOUBLE / 60), 0)::BIGINT AS minutes_since_last_post,
    CASE WHEN highest > 0 AND lowest <> 0 THEN highest - lowest ELSE 0 END AS subscribers_since_last_stream
FROM totals LEFT JOIN winners
    ON totals.subreddit IS NOT DISTINCT FROM winners.subreddit AND totals.day IS NOT DISTINCT FROM winners.day
