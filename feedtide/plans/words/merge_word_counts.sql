WITH ${archived_posts},
${title_tokens}
SELECT CAST(timezone('UTC', window_start) AS DATE) AS day, word,
    count(*) AS occurrences, count(DISTINCT window_start) AS windows
FROM tokens GROUP BY 1, 2
