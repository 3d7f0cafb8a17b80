WITH ${sightings},
firsts AS (
    SELECT *,
        count(*) FILTER (author = '[deleted]') OVER (PARTITION BY id) > 0 AS author_gone,
        count(*) FILTER (title = '[removed]') OVER (PARTITION BY id) > 0 AS title_gone
    FROM sightings
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY arrival_ts, partition_id, record_offset) = 1
),
posts AS (
    SELECT * REPLACE (if(author_gone, '[deleted]', author) AS author, if(title_gone, '[removed]', title) AS title)
    FROM firsts
),
${window_metrics},
erased AS (
    SELECT window_start,
        count(*) FILTER (author_gone AND author IS DISTINCT FROM '[deleted]') AS authors_erased,
        count(*) FILTER (title_gone AND title IS DISTINCT FROM '[removed]') AS titles_erased
    FROM firsts GROUP BY window_start
)
SELECT window_start, posts, authors_erased, titles_erased, most_frequent_author, most_popular_word_in_title
FROM erased JOIN metrics USING (window_start)
WHERE authors_erased + titles_erased > 0
