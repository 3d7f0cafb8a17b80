WITH ${archived_posts},
${window_metrics}
SELECT window_start, posts, percentage_18plus, percentage_original_content FROM metrics
