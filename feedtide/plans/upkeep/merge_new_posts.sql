WITH ${topic_as_records},
${decoded_posts},
${first_documents}
SELECT id, false AS inserted, docs, first_stored_at AS stored_at, title FROM kept
UNION ALL
SELECT id, true, 1, arrival_ts, title FROM posts ANTI JOIN stored_posts USING (id)
