-- uses: tested_cells
SELECT mart, column_name, entity_id, ingested_at FROM tested_cells WHERE cell IS NULL
