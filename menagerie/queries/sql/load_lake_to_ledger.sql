-- uses: unloaded_lines
SELECT entity, id, line_text AS raw_payload, source_file,
    TIMESTAMP '2025-05-15 02:00:00' AS loaded_at
FROM unloaded_lines
WHERE is_document
