WITH ${archived_posts}
SELECT subreddit, arrival_ts AS silent_from, arrival_ts + INTERVAL 1800 SECOND AS alert_at,
    lead(arrival_ts) OVER (PARTITION BY subreddit ORDER BY arrival_ts) AS resumed_at
FROM (SELECT DISTINCT subreddit, arrival_ts FROM posts WHERE subreddit IS NOT NULL)
QUALIFY coalesce(resumed_at, (SELECT max(arrival_ts) FROM post_sightings)) > alert_at
