${title_words},
-- tokens: the words, and an empty one for each empty or indented title
tokens AS (
    SELECT * FROM words
    UNION ALL
    SELECT *, '' FROM posts WHERE title = '' OR regexp_matches(title, '^[ \t\n\x0B\f\r]+[^ \t\n\x0B\f\r]')
)
