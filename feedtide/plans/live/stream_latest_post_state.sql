SELECT id, title, author, over_18, score, num_comments, first_value(arrival_ts) OVER history AS first_seen,
    arrival_ts AS last_seen, score - first_value(score) OVER history AS score_change
FROM post_sightings
WINDOW history AS (PARTITION BY id ORDER BY arrival_ts, partition_id, record_offset)
QUALIFY row_number() OVER history = count(*) OVER (PARTITION BY id)
