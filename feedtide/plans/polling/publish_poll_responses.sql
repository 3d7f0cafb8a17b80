SELECT poll_id, body AS record_value, polled_at AS arrival_ts
FROM poll_responses WHERE body <> '{"message":"Forbidden","error":403}'
