-- keyed: the last document written for each community, window and metric
keyed AS (
    SELECT subreddit, window_start, metric, metric_value, doc_id, written_at,
        count(*) OVER (PARTITION BY subreddit, window_start, metric) AS writes
    FROM (SELECT *, to_timestamp(floor(epoch_us(written_at) / 500e6) * 500 - 500) AS window_start FROM stored_metrics)
    QUALIFY row_number() OVER (PARTITION BY subreddit, window_start, metric ORDER BY written_at DESC, doc_id DESC) = 1
)
