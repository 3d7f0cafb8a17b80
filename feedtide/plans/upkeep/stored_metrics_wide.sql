WITH ${keyed_metrics},
typed AS (
    SELECT *,
        CASE WHEN isfinite(TRY_CAST(metric_value AS DOUBLE)) THEN TRY_CAST(metric_value AS DOUBLE) END AS number,
        TRY_CAST(regexp_extract(metric_value, '^[+-]?\d+$') AS BIGINT) AS whole
    FROM keyed
    WHERE metric IN (
        'most_popular_word_in_title', 'percentage_18plus', 'percentage_original_content', 'most_frequent_author',
        'most_frequent_domain', 'minutes_since_last_post', 'subscribers_since_last_stream'
    )
)
SELECT subreddit, window_start,
    any_value(metric_value) FILTER (metric = 'most_popular_word_in_title') AS most_popular_word_in_title,
    any_value(number) FILTER (metric = 'percentage_18plus') AS percentage_18plus,
    any_value(number) FILTER (metric = 'percentage_original_content') AS percentage_original_content,
    any_value(metric_value) FILTER (metric = 'most_frequent_author') AS most_frequent_author,
    any_value(metric_value) FILTER (metric = 'most_frequent_domain') AS most_frequent_domain,
    any_value(whole) FILTER (metric = 'minutes_since_last_post') AS minutes_since_last_post,
    any_value(whole) FILTER (metric = 'subscribers_since_last_stream') AS subscribers_since_last_stream,
    (7 - count(*))::INT AS metrics_missing, (sum(writes) - count(*))::BIGINT AS extra_docs
FROM typed GROUP BY subreddit, window_start
