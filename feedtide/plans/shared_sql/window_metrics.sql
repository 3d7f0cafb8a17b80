${title_tokens},
value_counts AS (
    SELECT window_start, field, field_value, count(*) AS occurrences
    FROM (
        SELECT window_start, 'word' AS field, word AS field_value FROM tokens
        UNION ALL SELECT window_start, 'author', author FROM posts WHERE author IS NOT NULL
        UNION ALL SELECT window_start, 'domain', domain FROM posts WHERE domain IS NOT NULL
    )
    GROUP BY ALL
),
winners AS (
    SELECT window_start, field, first(field_value ORDER BY occurrences DESC, field_value) AS winner
    FROM value_counts GROUP BY ALL
),
totals AS (
    SELECT window_start,
        count(*) AS posts,
        count(*) FILTER (over_18) AS adult,
        count(*) FILTER (is_original_content) AS original,
        list(created_utc ORDER BY created_utc DESC) FILTER (created_utc > 0 AND isfinite(created_utc)) AS created,
        max(subreddit_subscribers) AS highest,
        min(subreddit_subscribers) AS lowest,
        least(lowest, coalesce(first(subreddit_subscribers ORDER BY arrival_ts, partition_id, record_offset), 0))
            AS lowest_from_first
    FROM posts GROUP BY window_start
),
-- metrics: the seven stored metrics of each window of posts
metrics AS (
    SELECT window_start, window_start + INTERVAL 500 SECOND AS window_end, posts,
        (SELECT winner FROM winners WHERE window_start = totals.window_start AND field = 'word')
            AS most_popular_word_in_title,
        adult / posts * 100 AS percentage_18plus,
        original / posts * 100 AS percentage_original_content,
        (SELECT winner FROM winners WHERE window_start = totals.window_start AND field = 'author')
            AS most_frequent_author,
        (SELECT winner FROM winners WHERE window_start = totals.window_start AND field = 'domain')
            AS most_frequent_domain,
        coalesce(floor((created[1]::FLOAT - created[2]::FLOAT)::DOUBLE / 60), 0)::BIGINT AS minutes_since_last_post,
        CASE WHEN highest > 0 AND lowest_from_first <> 0 THEN highest - lowest_from_first ELSE 0 END
            AS subscribers_since_last_stream
    FROM totals
)
