-- uses: ledger_rows
SELECT entity, id, loaded_at, count(*) AS tied_rows,
    count(DISTINCT raw_payload) AS payload_count, count(DISTINCT source_file) AS file_count,
    max(source_file) AS winning_file
FROM (FROM ledger_rows QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY entity, id))
WHERE id IS NOT NULL
GROUP BY entity, id, loaded_at
HAVING payload_count > 1
