WITH ${archived_posts},
counted AS (
    SELECT *,
        floor(created_utc / 500) * 500 AS start,
        count(author) OVER (PARTITION BY start, author) AS author_posts,
        count(domain) OVER (PARTITION BY start, domain) AS domain_posts
    FROM posts WHERE created_utc > 0 AND created_utc < 4294967296
)
SELECT to_timestamp(start) AS window_start, count(*) AS posts,
    count(*) FILTER (arrival_ts >= to_timestamp(start + 500)) AS arrived_after_end,
    count(*) FILTER (over_18) / count(*) * 100 AS percentage_18plus,
    count(*) FILTER (is_original_content) / count(*) * 100 AS percentage_original_content,
    first(author ORDER BY author_posts DESC, author) AS most_frequent_author,
    first(domain ORDER BY domain_posts DESC, domain) AS most_frequent_domain
FROM counted GROUP BY start
