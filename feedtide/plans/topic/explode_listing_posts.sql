WITH records AS (SELECT DISTINCT * FROM topic_records),
${replies},
children AS (
    SELECT arrival_ts, partition_id, record_offset, CAST(child.key AS INT) AS place, child.value AS child
    FROM (
        SELECT * FROM replies
        WHERE outcome NOT IN ('forbidden', 'rate_limited') AND json_type(reply, '$.data.children') = 'ARRAY'
    ), json_each(reply, '$.data.children') AS child
),
appearances AS (
    SELECT *, child ->> '$.data.id' AS id FROM children
    WHERE json_type(child, '$.data.id') NOT IN ('NULL', 'ARRAY', 'OBJECT')
)
SELECT id, count(*) OVER (PARTITION BY id) AS appearances, min(place) OVER (PARTITION BY id) > 0 AS missed,
    arrival_ts, place AS first_position,
    CASE WHEN json_type(child, '$.data.title') NOT IN ('ARRAY', 'OBJECT') THEN child ->> '$.data.title' END AS title
FROM appearances
QUALIFY row_number() OVER (PARTITION BY id ORDER BY arrival_ts, partition_id, record_offset, place) = 1
