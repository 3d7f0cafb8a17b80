WITH starts AS (
    SELECT partition_id, arg_max(next_offset, commit_id) AS start_offset
    FROM group_offsets WHERE consumer_group = 'post-consumer' GROUP BY partition_id
),
records AS (
    SELECT DISTINCT * FROM topic_records LEFT JOIN starts USING (partition_id)
    WHERE start_offset IS NULL OR record_offset >= start_offset
),
${decoded_posts}
SELECT partition_id, start_offset,
    (SELECT count(*) FROM records WHERE partition_id = parts.partition_id) AS records,
    (SELECT count(*) FROM posts WHERE partition_id = parts.partition_id) AS new_posts,
    coalesce((SELECT max(record_offset) + 1 FROM records WHERE partition_id = parts.partition_id), start_offset)
        AS next_offset
FROM (SELECT DISTINCT partition_id FROM topic_records) AS parts LEFT JOIN starts USING (partition_id)
