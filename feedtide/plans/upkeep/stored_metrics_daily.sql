WITH ${keyed_metrics},
typed AS (
    SELECT *,
        CAST(timezone('UTC', window_start) AS DATE) AS day,
        CASE WHEN isfinite(TRY_CAST(metric_value AS DOUBLE)) THEN TRY_CAST(metric_value AS DOUBLE) END AS number,
        TRY_CAST(regexp_extract(metric_value, '^[+-]?\d+$') AS BIGINT) AS whole,
        count(metric_value) OVER (PARTITION BY subreddit, day, metric, metric_value) AS times
    FROM keyed
)
SELECT subreddit, day, count(DISTINCT window_start) AS windows,
    avg(number) FILTER (metric = 'percentage_18plus') AS mean_percentage_18plus,
    avg(number) FILTER (metric = 'percentage_original_content') AS mean_percentage_original_content,
    max(whole) FILTER (metric = 'minutes_since_last_post') AS max_minutes_since_last_post,
    first(metric_value ORDER BY times DESC, metric_value) FILTER (metric = 'most_popular_word_in_title') AS top_word
FROM typed GROUP BY subreddit, day
