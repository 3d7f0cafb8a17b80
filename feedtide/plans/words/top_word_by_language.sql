WITH pieces AS (SELECT lang, unnest(string_split_regex(text, '[ \t\n\x0B\f\r]')) AS word FROM documents),
tokens AS (
    SELECT * FROM pieces WHERE word <> ''
    UNION ALL
    SELECT lang, CASE WHEN text = '' OR regexp_matches(text, '^[ \t\n\x0B\f\r]+[^ \t\n\x0B\f\r]') THEN '' END
    FROM documents
)
SELECT lang, first(word ORDER BY times DESC, word) AS top_word, max(times) AS occurrences, sum(times)::BIGINT AS tokens
FROM (SELECT lang, word, count(word) AS times FROM tokens GROUP BY ALL) GROUP BY lang
