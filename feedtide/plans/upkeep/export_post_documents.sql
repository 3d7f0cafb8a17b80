WITH ${first_documents}
SELECT entry.key AS field,
    count(*) AS documents,
    count(*) FILTER (entry.type = 'VARCHAR') AS text_documents,
    count(*) FILTER (entry.type = 'ARRAY') AS array_documents,
    count(DISTINCT entry.value ->> '$') FILTER (entry.type = 'VARCHAR') AS distinct_texts,
    coalesce(sum(json_array_length(entry.value)) FILTER (entry.type = 'ARRAY'), 0)::BIGINT AS elements
FROM kept, json_each(fields) AS entry
WHERE json_type(fields) = 'OBJECT' AND entry.type <> 'NULL' AND entry.key <> '_id'
GROUP BY field
