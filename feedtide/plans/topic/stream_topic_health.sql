WITH ${topic_as_records},
${replies}
SELECT window_start, partition_id, count(*) AS deliveries,
    count(*) FILTER (outcome = 'post') AS with_post,
    count(*) FILTER (outcome IN ('forbidden', 'rate_limited')) AS refused,
    deliveries - with_post - refused AS unusable,
    coalesce(sum(strlen(record_value)), 0)::BIGINT AS bytes,
    0::BIGINT AS late,
    window_start + INTERVAL 1100 SECOND <= (SELECT max(arrival_ts) FROM records) AS closed
FROM replies
GROUP BY window_start, partition_id
