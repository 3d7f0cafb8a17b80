WITH ${archived_posts},
dated AS (
    SELECT *, timezone('UTC', to_timestamp(floor(created_utc))) AS created
    FROM posts WHERE subreddit IS NOT NULL AND created_utc > 0 AND created_utc < 4294967296
)
SELECT subreddit, isodow(created)::INT AS week_day, hour(created)::INT AS hour_of_day, count(*) AS posts,
    count(*) / sum(count(*)) OVER (PARTITION BY subreddit) * 100 AS percentage_of_week,
    count(*) FILTER (over_18) / count(*) * 100 AS percentage_18plus
FROM dated GROUP BY subreddit, week_day, hour_of_day
