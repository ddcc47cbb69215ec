-- uses: extract_new_to_lake
-- The ledger rows that an extraction leads to. The day stands in for the name of their file.
SELECT entity, TRY_CAST(payload ->> '$.id' AS BIGINT) AS id, payload AS raw_payload,
    lake_day::VARCHAR AS source_file, TIMESTAMP '2025-05-15 02:00:00' AS loaded_at
FROM extract_new_to_lake
