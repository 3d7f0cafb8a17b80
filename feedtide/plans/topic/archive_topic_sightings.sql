WITH ${topic_as_records},
${decoded_posts}
SELECT id,
    CASE WHEN json_type(post, '$.subreddit') NOT IN ('ARRAY', 'OBJECT') THEN post ->> '$.subreddit' END AS subreddit,
    title, author, domain,
    CASE WHEN json_type(post, '$.url') NOT IN ('ARRAY', 'OBJECT') THEN post ->> '$.url' END AS url,
    CASE WHEN json_type(post, '$.over_18') NOT IN ('NULL', 'ARRAY', 'OBJECT') THEN over_18 END AS over_18,
    CASE WHEN json_type(post, '$.is_original_content') NOT IN ('NULL', 'ARRAY', 'OBJECT') THEN is_original_content END
        AS is_original_content,
    created_utc, subreddit_subscribers,
    TRY_CAST(regexp_extract(post ->> '$.score', '^[+-]?\d+$') AS BIGINT) AS score,
    TRY_CAST(regexp_extract(post ->> '$.num_comments', '^[+-]?\d+$') AS BIGINT) AS num_comments,
    CASE WHEN json_type(post, '$.crosspost_parent') NOT IN ('ARRAY', 'OBJECT') THEN post ->> '$.crosspost_parent' END
        AS crosspost_parent,
    arrival_ts, partition_id, record_offset
FROM decoded
