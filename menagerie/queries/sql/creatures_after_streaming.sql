-- uses: load_lake_to_ledger
SELECT * FROM (
    SELECT *, false AS is_streamed FROM ledger_rows
    UNION ALL SELECT *, true FROM load_lake_to_ledger)
WHERE entity = 'creatures' AND id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY is_streamed DESC, loaded_at DESC, source_file DESC, raw_payload DESC) = 1
