WITH ${archived_posts},
${window_metrics}
SELECT window_start, window_end, posts, percentage_18plus, percentage_original_content,
    most_frequent_author, most_frequent_domain
FROM metrics WHERE window_end + INTERVAL 600 SECOND <= (SELECT max(arrival_ts) FROM post_sightings)
