-- uses: tested_cells
SELECT mart, column_name, cell AS repeated_value, count(*) AS row_count,
    min(entity_id) AS smallest_id
FROM tested_cells
WHERE mart NOT LIKE 'bridge%' AND regexp_matches(column_name, '_(id|name)$') AND cell IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
