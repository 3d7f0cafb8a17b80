WITH ${archived_posts},
timely AS (
    SELECT * FROM sightings
    QUALIFY max(arrival_ts) OVER (PARTITION BY partition_id ORDER BY record_offset) <= arrival_ts + INTERVAL 500 SECOND
),
timely_posts AS (
    SELECT * FROM timely
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY arrival_ts, partition_id, record_offset) = 1
),
earlier AS (
    SELECT window_start, list(id ORDER BY id) AS ids, count(*) FILTER (over_18) / count(*) * 100 AS share
    FROM timely_posts GROUP BY window_start
),
later AS (
    SELECT window_start, list(id ORDER BY id) AS ids, count(*) FILTER (over_18) / count(*) * 100 AS share
    FROM posts GROUP BY window_start
)
SELECT window_start, coalesce(len(earlier.ids), 0) AS posts_before, coalesce(len(later.ids), 0) AS posts_after,
    earlier.share AS percentage_18plus_before, later.share AS percentage_18plus_after
FROM earlier FULL JOIN later USING (window_start)
WHERE earlier.ids IS DISTINCT FROM later.ids
