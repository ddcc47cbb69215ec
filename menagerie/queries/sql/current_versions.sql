-- uses: ledger_rows
SELECT * FROM ledger_rows
QUALIFY row_number() OVER (
    PARTITION BY entity, id ORDER BY loaded_at DESC, source_file DESC, raw_payload DESC) = 1
