WITH ${archived_posts},
${window_metrics}
SELECT window_start, most_popular_word_in_title,
    coalesce(max(occurrences), 0) AS occurrences, coalesce(sum(occurrences), 0)::BIGINT AS tokens
FROM metrics LEFT JOIN (SELECT * FROM value_counts WHERE field = 'word') USING (window_start)
GROUP BY ALL
