WITH ${archived_posts},
${window_metrics}
SELECT window_start, window_end, metric, text_value, number_value
FROM metrics, LATERAL (
    VALUES
        ('most_popular_word_in_title', most_popular_word_in_title, NULL),
        ('most_frequent_author', most_frequent_author, NULL),
        ('most_frequent_domain', most_frequent_domain, NULL),
        ('percentage_18plus', NULL, percentage_18plus),
        ('percentage_original_content', NULL, percentage_original_content),
        ('minutes_since_last_post', NULL, minutes_since_last_post),
        ('subscribers_since_last_stream', NULL, subscribers_since_last_stream)
) AS documents(metric, text_value, number_value)
