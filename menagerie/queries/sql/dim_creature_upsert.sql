-- uses: upserted_rows
SELECT creature_id, creature_name, height, weight, base_experience, ingested_at
FROM upserted_rows
WHERE mart = 'dim_creature' AND deleted_in IS NULL
