SELECT subreddit, polled_at AS paused_at,
    lead(polled_at) OVER (PARTITION BY subreddit ORDER BY polled_at) AS resumed_at,
    (epoch_us(resumed_at) - epoch_us(polled_at)) / 1e6 AS seconds
FROM poll_responses
QUALIFY seconds > 300
