WITH RECURSIVE ${archived_posts},
families AS (
    SELECT id, id AS root_id, 0 AS depth, crosspost_parent IS NULL AS root_is_original
    FROM posts WHERE crosspost_parent IS NULL OR crosspost_parent NOT IN (SELECT id FROM posts)
    UNION ALL
    SELECT posts.id, root_id, depth + 1, root_is_original
    FROM posts JOIN families ON posts.crosspost_parent = families.id
)
SELECT id, root_id, depth, family_size, root_is_original
FROM posts LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY root_id) AS family_size FROM families) USING (id)
