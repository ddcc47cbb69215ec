-- uses: lake_rows, ledger_rows
SELECT * FROM lake_rows ANTI JOIN ledger_rows USING (entity, source_file) WHERE NOT is_blank
