-- kept: each stored id's first document, with its scalar title and author
kept AS (
    SELECT *,
        count(*) OVER (PARTITION BY id) AS docs,
        min(stored_at) OVER (PARTITION BY id) AS first_stored_at,
        CASE WHEN json_valid(doc) THEN CAST(doc AS JSON) END AS fields,
        CASE WHEN json_type(fields, '$.title') NOT IN ('ARRAY', 'OBJECT') THEN fields ->> '$.title' END AS title,
        CASE WHEN json_type(fields, '$.author') NOT IN ('ARRAY', 'OBJECT') THEN fields ->> '$.author' END AS author
    FROM stored_posts
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY doc_id) = 1
)
