-- uses: ledger_rows, lake_rows
WITH in_lake AS (
    SELECT source_file, coalesce(list(line_text ORDER BY line_text)
        FILTER (NOT regexp_full_match(line_text, '[ \t]*')), []) AS lines
    FROM lake_lines
    GROUP BY source_file),
in_ledgers AS (
    SELECT source_file, list(raw_payload ORDER BY raw_payload) AS payloads
    FROM ledger_rows
    GROUP BY source_file)
SELECT source_file,
    CASE
        WHEN lines IS NULL THEN 'gone'
        WHEN source_file NOT IN (SELECT source_file FROM lake_rows) THEN 'ignored'
        WHEN payloads IS NULL THEN 'waiting'
        WHEN lines = payloads THEN 'loaded'
        ELSE 'rewritten'
    END AS status,
    coalesce(len(lines), 0) AS lake_rows,
    coalesce(len(payloads), 0) AS ledger_rows
FROM in_lake
FULL JOIN in_ledgers USING (source_file)
