WITH ${archived_posts},
shares AS (
    SELECT day, domain, count(*) AS posts, count(DISTINCT author) AS authors,
        count(*) / sum(count(*)) OVER (PARTITION BY day) * 100 AS percentage,
        (rank() OVER (PARTITION BY day ORDER BY count(*) DESC))::INT AS domain_rank
    FROM posts WHERE domain IS NOT NULL GROUP BY day, domain
)
SELECT today.*,
    CASE WHEN today.day - 1 IN (SELECT day FROM shares) THEN coalesce(yesterday.percentage, 0) END
        AS previous_percentage
FROM shares AS today
LEFT JOIN shares AS yesterday ON yesterday.day = today.day - 1 AND yesterday.domain = today.domain
