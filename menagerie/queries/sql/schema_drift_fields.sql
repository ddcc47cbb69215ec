-- uses: ledger_rows, declared_fields
WITH RECURSIVE visited(entity, row_no, loaded_at, path, content) AS (
    SELECT entity, row_number() OVER (), loaded_at, '$', raw_payload::JSON FROM ledger_rows
    UNION ALL (
        SELECT entity, row_no, loaded_at, path || '.' || unnest(json_keys(content)),
            unnest(json_extract(content, '$.*'))
        FROM visited
        WHERE json_type(content) = 'OBJECT'
        UNION ALL
        SELECT entity, row_no, loaded_at, path || '[]', unnest(json_extract(content, '$[*]'))
        FROM visited
        WHERE json_type(content) = 'ARRAY'))
SELECT entity, path AS field_path,
    CASE coalesce(json_type(content), 'NULL')
        WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string'
        WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number'
    END AS json_kind,
    count(DISTINCT row_no) AS row_count,
    min(loaded_at) AS first_loaded_at,
    max(loaded_at) AS last_loaded_at,
    count(kind) > 0 AS is_declared
FROM visited
LEFT JOIN declared_fields USING (entity, path)
WHERE path <> '$'
GROUP BY ALL
