WITH ${topic_as_records},
${decoded_posts},
${window_metrics}
SELECT * EXCLUDE (posts) FROM metrics
