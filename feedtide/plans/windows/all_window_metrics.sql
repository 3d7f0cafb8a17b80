WITH ${archived_posts},
${window_metrics}
SELECT * FROM metrics
