-- sightings: each archived record once, with its window and day
sightings AS (
    SELECT DISTINCT *,
        to_timestamp(floor(epoch_us(arrival_ts) / 500e6) * 500) AS window_start,
        CAST(timezone('UTC', arrival_ts) AS DATE) AS day
    FROM post_sightings
)
