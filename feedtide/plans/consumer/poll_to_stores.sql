WITH ${polls_as_records},
${decoded_posts},
polled AS (
    SELECT window_start, count(*) AS polls,
        count(*) FILTER (record_value <> '{"message":"Forbidden","error":403}') AS published,
        count(*) FILTER (outcome = 'post') AS with_post
    FROM replies GROUP BY window_start
),
kept AS (SELECT window_start, count(*) AS n, count(*) FILTER (over_18) AS adult FROM posts GROUP BY window_start)
SELECT window_start, polls, published, published - with_post AS rejected, with_post - coalesce(n, 0) AS repeats,
    coalesce(n, 0) AS posts, CASE WHEN n > 0 THEN 7 ELSE 0 END::BIGINT AS metric_docs,
    adult / n * 100 AS percentage_18plus
FROM polled LEFT JOIN kept USING (window_start)
