WITH ${archived_posts},
${window_metrics}
SELECT window_start, coalesce(len(created), 0) AS dated_posts,
    coalesce(floor((created[1] - created[2]) / 60), 0)::BIGINT AS minutes_exact, minutes_since_last_post
FROM totals JOIN metrics USING (window_start)
