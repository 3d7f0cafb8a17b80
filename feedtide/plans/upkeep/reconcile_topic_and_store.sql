WITH ${topic_as_records},
${decoded_posts},
${first_documents}
SELECT coalesce(posts.id, kept.id) AS id, coalesce(docs, 0) AS docs,
    CASE
        WHEN kept.id IS NULL THEN 'missing'
        WHEN posts.id IS NULL THEN 'store_only'
        WHEN docs >= 2 THEN 'stored_twice'
        ELSE 'stored_once'
    END AS status,
    CASE WHEN posts.id = kept.id THEN posts.title IS DISTINCT FROM kept.title END AS title_differs,
    CASE WHEN posts.id = kept.id THEN posts.author IS DISTINCT FROM kept.author END AS author_differs
FROM posts FULL JOIN kept ON posts.id = kept.id
