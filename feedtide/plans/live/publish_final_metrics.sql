WITH clocked AS (
    SELECT * REPLACE (max(arrival_ts) OVER (PARTITION BY partition_id ORDER BY record_offset) AS arrival_ts)
    FROM post_sightings
),
posts AS (
    SELECT *, to_timestamp(floor(epoch_us(arrival_ts) / 500e6) * 500) AS window_start FROM clocked
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY arrival_ts, partition_id, record_offset) = 1
),
${window_metrics}
SELECT * EXCLUDE (posts) FROM metrics
