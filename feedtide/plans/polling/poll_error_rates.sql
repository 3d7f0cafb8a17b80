WITH ${polls_as_records},
${replies}
SELECT subreddit, to_timestamp(floor(epoch(arrival_ts) / 3600) * 3600) AS hour_start,
    count(*) AS polls,
    count(*) FILTER (outcome = 'forbidden') AS forbidden,
    count(*) FILTER (outcome = 'rate_limited') AS rate_limited,
    count(*) FILTER (outcome = 'post') AS with_post,
    count(*) FILTER (record_value = 'access token is not valid') AS no_token,
    polls - forbidden - rate_limited - with_post - no_token AS other,
    (polls - with_post) / polls * 100 AS failure_percentage
FROM replies GROUP BY subreddit, hour_start
