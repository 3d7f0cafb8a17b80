WITH ${archived_posts}
SELECT id, url, lag(id) OVER history AS previous_id,
    (epoch_us(arrival_ts) - epoch_us(lag(arrival_ts) OVER history)) / 1e6 AS seconds_after,
    coalesce(author = lag(author) OVER history, false) AS same_author,
    coalesce(subreddit = lag(subreddit) OVER history, false) AS same_community
FROM posts WHERE url <> ''
WINDOW history AS (PARTITION BY url ORDER BY arrival_ts, partition_id, record_offset)
QUALIFY seconds_after <= 86400
