-- uses: extracted_rows
SELECT entity, id,
    last(raw_payload ORDER BY loaded_at, is_extracted, source_file, raw_payload) ->> '$.name'
        AS entity_name,
    bool_and(is_extracted) AS is_new
FROM (SELECT *, false AS is_extracted FROM ledger_rows UNION ALL SELECT *, true FROM extracted_rows)
WHERE id IS NOT NULL
GROUP BY entity, id
