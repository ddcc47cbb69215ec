-- uses: upserted_rows
SELECT creature_id, stat_hp, stat_attack, stat_defense, stat_special_attack, stat_special_defense,
    stat_speed, ingested_at
FROM upserted_rows
WHERE mart = 'fact_creature_stats' AND deleted_in IS NULL
