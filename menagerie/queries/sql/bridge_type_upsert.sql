-- uses: upserted_rows
SELECT creature_id, type_name, type_slot, is_primary, ingested_at,
    ingested_at < (
        SELECT max(loaded_at) FROM raw_creatures WHERE id IS NOT DISTINCT FROM creature_id
    ) AS is_stale
FROM upserted_rows
WHERE mart = 'bridge_creature_type' AND deleted_in IS NULL
