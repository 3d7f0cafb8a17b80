WITH ${archived_posts},
counts AS (SELECT window_start, domain, count(domain) AS times FROM posts GROUP BY ALL)
SELECT window_start, first(domain ORDER BY times DESC, domain) AS most_frequent_domain,
    max(times) AS domain_posts, count(domain) AS domains
FROM counts GROUP BY window_start
