WITH ${archived_posts},
counts AS (SELECT epoch(window_start)::BIGINT AS start, count(*) AS n FROM posts GROUP BY ALL),
calendar AS (SELECT unnest(generate_series(min(start), max(start), 500)) AS start FROM counts),
baselines AS (
    SELECT start, n, count(*) OVER earlier AS windows,
        avg(coalesce(n, 0)) OVER earlier AS mean, stddev_pop(coalesce(n, 0)) OVER earlier AS deviation
    FROM calendar LEFT JOIN counts USING (start)
    WINDOW earlier AS (ORDER BY start ROWS BETWEEN 172 PRECEDING AND 1 PRECEDING)
)
SELECT to_timestamp(start) AS window_start, n AS posts, mean AS baseline_mean, deviation AS baseline_stddev,
    n > mean + 3 * deviation AS is_spike
FROM baselines WHERE n IS NOT NULL AND windows = 172
