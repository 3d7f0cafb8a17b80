WITH ${polls_as_records},
${replies},
numbered AS (
    SELECT *,
        count(*) FILTER (outcome = 'post') OVER history AS successes,
        lead(arrival_ts) OVER history AS next_poll_at
    FROM replies WINDOW history AS (PARTITION BY subreddit ORDER BY arrival_ts, record_offset)
)
SELECT first(record_offset ORDER BY arrival_ts, record_offset) AS first_poll_id, subreddit,
    min(arrival_ts) AS started_at, max(arrival_ts) AS ended_at, count(*) AS polls,
    last(next_poll_at ORDER BY arrival_ts, record_offset) AS recovered_at
FROM numbered WHERE outcome <> 'post'
GROUP BY subreddit, successes HAVING count(*) >= 3
