WITH RECURSIVE ${archived_posts},
uses AS (
    SELECT DISTINCT author, domain FROM posts
    WHERE author NOT IN ('', '[deleted]') AND domain <> '' AND NOT starts_with(domain, 'self.')
),
rare AS MATERIALIZED (SELECT * FROM uses QUALIFY count(*) OVER (PARTITION BY domain) BETWEEN 2 AND 5),
labels(author, group_id) USING KEY (author) AS (
    SELECT DISTINCT author, author FROM rare
    UNION ALL
    SELECT far.author, min(changed.group_id)
    FROM labels AS changed
    JOIN rare AS near ON near.author = changed.author
    JOIN rare AS far ON far.domain = near.domain
    JOIN recurring.labels AS known ON known.author = far.author
    WHERE changed.group_id < known.group_id
    GROUP BY far.author
),
members AS (SELECT author, group_id, count(*) OVER (PARTITION BY group_id) AS group_authors FROM labels),
domains AS (
    SELECT group_id, count(DISTINCT domain) AS group_domains FROM members JOIN rare USING (author) GROUP BY group_id
)
SELECT author, group_id, group_authors, group_domains FROM members JOIN domains USING (group_id)
