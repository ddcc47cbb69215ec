-- The lines of the files that belong to the lake.
SELECT *, split_part(source_file, '/', 1) AS entity,
    regexp_full_match(line_text, '[ \t]*') AS is_blank,
    json_type(TRY_CAST(line_text AS JSON)) IS NOT DISTINCT FROM 'OBJECT' AS is_document,
    TRY_CAST(TRY_CAST(line_text AS JSON) ->> '$.id' AS BIGINT) AS id
FROM lake_lines
WHERE regexp_full_match(source_file, '(creatures|types|abilities)(/[^/]*){4}\.jsonl')
