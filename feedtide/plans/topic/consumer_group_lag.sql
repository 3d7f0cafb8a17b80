WITH committed AS (
    SELECT partition_id, arg_max(next_offset, commit_id) AS next_offset
    FROM group_offsets WHERE consumer_group = 'post-consumer' GROUP BY partition_id
),
records AS (
    SELECT DISTINCT partition_id, record_offset, arrival_ts, next_offset,
        coalesce(record_offset >= next_offset, true) AS unread
    FROM topic_records LEFT JOIN committed USING (partition_id)
)
SELECT partition_id, next_offset, max(record_offset) + 1 AS end_offset, count(*) FILTER (unread) AS unread_records,
    coalesce((epoch_us(max(arrival_ts)) - epoch_us(arg_min(arrival_ts, record_offset) FILTER (unread))) / 1e6, 0)
        AS seconds_behind
FROM records GROUP BY partition_id, next_offset
