-- uses: ledger_rows
-- The current versions before (run 1) and after (run 2) the loads of one day are withdrawn.
SELECT run_no, ledger_rows.*
FROM ledger_rows
JOIN (VALUES (1), (2)) AS runs(run_no) ON run_no = 1 OR loaded_at::DATE <> DATE '2025-04-28'
QUALIFY row_number() OVER (
    PARTITION BY run_no, entity, id ORDER BY loaded_at DESC, source_file DESC, raw_payload DESC) = 1
