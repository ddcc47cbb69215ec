-- uses: tested_cells
SELECT mart, column_name, cell AS missing_value, count(*) AS row_count,
    min(ingested_at) AS first_ingested_at
FROM tested_cells
ANTI JOIN (FROM tested_cells WHERE mart LIKE 'dim%') USING (column_name, cell)
WHERE column_name <> 'stat_hp' AND cell IS NOT NULL
GROUP BY ALL
