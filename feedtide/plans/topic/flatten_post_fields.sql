WITH ${topic_as_records},
${decoded_posts},
${post_fields}
SELECT id, field, kind,
    CASE WHEN kind IN ('string', 'boolean') THEN value ->> '$' END AS text_value,
    CASE WHEN kind = 'number' THEN CAST(value AS DOUBLE) END AS number_value,
    (CASE kind WHEN 'array' THEN json_array_length(value) WHEN 'object' THEN len(json_keys(value)) END)::INT AS elements
FROM fields WHERE kind <> 'null'
