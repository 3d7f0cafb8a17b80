WITH ${topic_as_records},
${replies}
SELECT DISTINCT partition_id, record_offset, arrival_ts, record_value, outcome AS reason
FROM replies WHERE outcome NOT IN ('post', 'forbidden', 'rate_limited')
