WITH ${first_documents}
SELECT id, doc_id, stored_at, docs,
    CASE WHEN json_type(fields, '$.subreddit') = 'VARCHAR' THEN fields ->> '$.subreddit' END AS subreddit,
    CASE WHEN json_type(fields, '$.title') = 'VARCHAR' THEN fields ->> '$.title' END AS title,
    CASE WHEN json_type(fields, '$.author') = 'VARCHAR' THEN fields ->> '$.author' END AS author,
    CASE WHEN json_type(fields, '$.domain') = 'VARCHAR' THEN fields ->> '$.domain' END AS domain,
    coalesce(lower(fields ->> '$.over_18') = 'true', false) AS over_18,
    coalesce(lower(fields ->> '$.is_original_content') = 'true', false) AS is_original_content,
    TRY_CAST(fields ->> '$.created_utc' AS DOUBLE) AS created_utc,
    TRY_CAST(regexp_extract(fields ->> '$.subreddit_subscribers', '^[+-]?\d+$') AS BIGINT) AS subreddit_subscribers
FROM kept
