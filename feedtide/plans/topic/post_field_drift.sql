WITH ${topic_as_records},
${decoded_posts},
${post_fields},
counts AS (SELECT day, field, kind, count(*) AS posts FROM fields GROUP BY ALL)
SELECT *,
    posts / (SELECT count(*) FROM posts WHERE posts.day = counts.day) * 100 AS percentage,
    lag(day) OVER history IS NULL AS is_new,
    lead(day) OVER history IS NULL AS is_last
FROM counts WINDOW history AS (PARTITION BY field, kind ORDER BY day)
