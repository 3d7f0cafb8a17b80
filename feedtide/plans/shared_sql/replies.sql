-- replies: each row of records, with its parsed reply and what that is
parsed AS (
    SELECT *,
        CASE WHEN json_valid(record_value) THEN CAST(record_value AS JSON) END AS reply,
        reply -> '$.data.children[0].data' AS post,
        to_timestamp(floor(epoch_us(arrival_ts) / 500e6) * 500) AS window_start,
        CAST(timezone('UTC', arrival_ts) AS DATE) AS day
    FROM records
),
replies AS MATERIALIZED (
    SELECT *,
        CASE
            WHEN coalesce(record_value, '') = '' THEN 'empty'
            WHEN reply IS NULL THEN 'not_json'
            WHEN json_type(reply) <> 'OBJECT' THEN 'not_object'
            WHEN json_exists(reply, '$.message') AND (reply ->> '$.error') = '403' THEN 'forbidden'
            WHEN json_exists(reply, '$.message') AND (reply ->> '$.error') = '429' THEN 'rate_limited'
            WHEN json_type(post) IS DISTINCT FROM 'OBJECT' THEN 'no_post'
            WHEN coalesce(json_type(post, '$.id'), 'NULL') IN ('NULL', 'ARRAY', 'OBJECT') THEN 'no_id'
            ELSE 'post'
        END AS outcome
    FROM parsed
)
