WITH ${sightings},
marked AS (
    SELECT *,
        row_number() OVER (PARTITION BY id ORDER BY arrival_ts, partition_id, record_offset) = 1 AS is_new,
        count(*) OVER (PARTITION BY subreddit, day, id) AS times
    FROM sightings
)
SELECT subreddit, day, count(*) AS sightings, count(*) FILTER (is_new) AS new_posts,
    count(*) FILTER (NOT is_new) / count(*) * 100 AS repeat_percentage,
    first(id ORDER BY times DESC, id) AS most_seen_id, max(times) AS most_seen_count
FROM marked WHERE subreddit IS NOT NULL GROUP BY subreddit, day
