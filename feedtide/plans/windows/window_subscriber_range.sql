WITH ${archived_posts},
${window_metrics}
SELECT window_start, highest, lowest,
    CASE WHEN highest > 0 AND lowest <> 0 THEN highest - lowest ELSE 0 END AS subscriber_range,
    subscribers_since_last_stream
FROM totals JOIN metrics USING (window_start)
