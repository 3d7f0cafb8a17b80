WITH ${sightings},
marked AS (
    SELECT *,
        row_number() OVER history AS place,
        count(*) OVER (PARTITION BY id) AS places,
        place = 1
            OR title IS DISTINCT FROM lag(title) OVER history
            OR author IS DISTINCT FROM lag(author) OVER history
            OR over_18 IS DISTINCT FROM lag(over_18) OVER history
            OR is_original_content IS DISTINCT FROM lag(is_original_content) OVER history AS opens
    FROM sightings WINDOW history AS (PARTITION BY id ORDER BY arrival_ts, partition_id, record_offset)
)
SELECT id, (row_number() OVER versions)::INT AS version, title, author, over_18, is_original_content,
    arrival_ts AS valid_from, lead(arrival_ts) OVER versions AS valid_to,
    coalesce(lead(place) OVER versions, places + 1) - place AS sightings
FROM marked WHERE opens WINDOW versions AS (PARTITION BY id ORDER BY place)
