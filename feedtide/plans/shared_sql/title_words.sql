-- words: each post once for every word of its title
words AS (
    SELECT * FROM (SELECT *, unnest(string_split_regex(title, '[ \t\n\x0B\f\r]')) AS word FROM posts) WHERE word <> ''
)
