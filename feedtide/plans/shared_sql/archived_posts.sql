${sightings},
-- posts: each id's first sighting
posts AS (
    SELECT * FROM sightings
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY arrival_ts, partition_id, record_offset) = 1
)
