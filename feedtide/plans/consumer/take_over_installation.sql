WITH starts AS (
    SELECT partition_id, arg_max(next_offset, commit_id) AS start_offset
    FROM group_offsets WHERE consumer_group = 'post-consumer' GROUP BY partition_id
),
records AS (
    SELECT DISTINCT *, coalesce(record_offset >= start_offset, true) AS is_read
    FROM topic_records LEFT JOIN starts USING (partition_id)
),
${decoded_posts},
known AS (SELECT * FROM decoded WHERE is_read AND id IN (SELECT id FROM stored_posts)),
-- unknown: each id that was not imported, at its first record read or else its first record
unknown AS (
    SELECT * FROM decoded WHERE id NOT IN (SELECT id FROM stored_posts)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY is_read DESC, arrival_ts, partition_id, record_offset) = 1
),
parts AS (
    SELECT partition_id, start_offset, max(record_offset) FILTER (is_read) AS last_offset FROM records GROUP BY ALL
)
SELECT partition_id, start_offset,
    (SELECT count(*) FROM known WHERE partition_id = parts.partition_id) AS known_records,
    (SELECT count(*) FROM unknown WHERE partition_id = parts.partition_id AND is_read) AS new_posts,
    (SELECT count(*) FROM unknown WHERE partition_id = parts.partition_id AND NOT is_read) AS lost_posts,
    coalesce(last_offset + 1, start_offset) AS next_offset
FROM parts
