records AS (SELECT arrival_ts, partition_id, record_offset, record_value FROM topic_records)
