WITH ${topic_as_records},
${decoded_posts}
SELECT partition_id, record_offset, arrival_ts, id, title, author, domain,
    over_18, is_original_content, created_utc, subreddit_subscribers
FROM decoded
