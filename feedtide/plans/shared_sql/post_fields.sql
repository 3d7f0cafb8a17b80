-- fields: each top-level field of each post, with its JSON kind
fields AS (
    SELECT posts.id, day, entry.key AS field, entry.value,
        CASE entry.type
            WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'ARRAY' THEN 'array'
            WHEN 'OBJECT' THEN 'object' WHEN 'NULL' THEN 'null' ELSE 'number'
        END AS kind
    FROM posts, json_each(post) AS entry
)
