WITH ${topic_as_records},
${decoded_posts},
post_days AS (SELECT day, count(*) AS n, count(DISTINCT author) AS authors FROM posts GROUP BY day),
window_days AS (
    SELECT CAST(timezone('UTC', window_start) AS DATE) AS day, 7 * count(*) AS docs, max(share) AS share
    FROM (SELECT window_start, count(*) FILTER (over_18) / count(*) * 100 AS share FROM posts GROUP BY window_start)
    GROUP BY ALL
)
SELECT day, coalesce(n, 0) AS posts, coalesce(authors, 0) AS authors, coalesce(docs, 0) AS metric_docs,
    share AS max_percentage_18plus
FROM post_days FULL JOIN window_days USING (day)
