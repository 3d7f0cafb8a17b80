WITH ${archived_posts}
SELECT id, subreddit, title, author, domain, over_18, is_original_content, created_utc, subreddit_subscribers,
    arrival_ts, partition_id, record_offset,
    (SELECT count(*) FROM sightings WHERE id = posts.id) AS sightings
FROM posts
