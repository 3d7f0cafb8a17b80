WITH records AS (SELECT partition_id, record_offset, arrival_ts, count(*) AS copies FROM topic_records GROUP BY ALL),
scanned AS (
    SELECT *,
        record_offset - lag(record_offset) OVER log AS step,
        (epoch_us(max(arrival_ts) OVER log) - epoch_us(arrival_ts)) / 1e6 AS behind
    FROM records WINDOW log AS (PARTITION BY partition_id ORDER BY record_offset)
)
SELECT partition_id, count(*) AS records, (sum(copies) - count(*))::BIGINT AS redelivered,
    min(record_offset) AS first_offset, max(record_offset) AS last_offset,
    count(*) FILTER (step > 1) AS gaps, last_offset - first_offset + 1 - count(*) AS missing_offsets,
    count(*) FILTER (behind > 0) AS out_of_order, max(behind) AS max_seconds_behind
FROM scanned GROUP BY partition_id
