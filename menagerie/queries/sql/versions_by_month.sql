-- uses: ledger_rows
SELECT snapshot_month, ledger_rows.*
FROM ledger_rows
JOIN (SELECT DISTINCT date_trunc('month', loaded_at)::DATE AS snapshot_month FROM raw_creatures)
    ON loaded_at < snapshot_month + INTERVAL 1 MONTH
QUALIFY row_number() OVER (
    PARTITION BY snapshot_month, entity, id
    ORDER BY loaded_at DESC, source_file DESC, raw_payload DESC) = 1
