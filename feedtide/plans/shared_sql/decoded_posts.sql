${replies},
-- decoded: the replies that hold a post, with its typed fields
decoded AS (
    SELECT *,
        post ->> '$.id' AS id,
        CASE WHEN json_type(post, '$.title') NOT IN ('ARRAY', 'OBJECT') THEN post ->> '$.title' END AS title,
        CASE WHEN json_type(post, '$.author') NOT IN ('ARRAY', 'OBJECT') THEN post ->> '$.author' END AS author,
        CASE WHEN json_type(post, '$.domain') NOT IN ('ARRAY', 'OBJECT') THEN post ->> '$.domain' END AS domain,
        coalesce(lower(post ->> '$.over_18') = 'true', false) AS over_18,
        coalesce(lower(post ->> '$.is_original_content') = 'true', false) AS is_original_content,
        TRY_CAST(post ->> '$.created_utc' AS DOUBLE) AS created_utc,
        TRY_CAST(regexp_extract(post ->> '$.subreddit_subscribers', '^[+-]?\d+$') AS BIGINT) AS subreddit_subscribers
    FROM replies WHERE outcome = 'post'
),
-- posts: each id's first record
posts AS MATERIALIZED (
    SELECT * FROM decoded
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY arrival_ts, partition_id, record_offset) = 1
)
