-- uses: extracted_rows, load_lake_to_ledger
SELECT * FROM (
    SELECT *, false AS is_extracted FROM ledger_rows
    UNION ALL SELECT *, false FROM load_lake_to_ledger
    UNION ALL SELECT *, true FROM extracted_rows)
QUALIFY row_number() OVER (
    PARTITION BY entity, id
    ORDER BY loaded_at DESC, is_extracted DESC, source_file DESC, raw_payload DESC) = 1
