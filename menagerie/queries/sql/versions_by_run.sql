-- uses: ledger_rows
-- The current versions as each of four successive runs sees them.
SELECT run_no, ledger_rows.*
FROM ledger_rows
JOIN (VALUES (1, '2025-03-01'), (2, '2025-04-01'), (3, 'infinity'), (4, 'infinity'))
    AS runs(run_no, cutoff) ON loaded_at < cutoff::TIMESTAMP
QUALIFY row_number() OVER (
    PARTITION BY run_no, entity, id ORDER BY loaded_at DESC, source_file DESC, raw_payload DESC) = 1
