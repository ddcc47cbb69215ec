-- uses: lake_rows
SELECT entity, id, last(line_text ORDER BY source_file, line_text) ->> '$.name' AS entity_name,
    max(source_file) AS source_file, count(*) AS ledger_rows
FROM lake_rows
WHERE is_document
GROUP BY entity, id
