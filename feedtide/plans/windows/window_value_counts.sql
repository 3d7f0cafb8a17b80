WITH ${archived_posts},
${window_metrics}
SELECT *, (rank() OVER (PARTITION BY window_start, field ORDER BY occurrences DESC))::INT AS value_rank
FROM value_counts
