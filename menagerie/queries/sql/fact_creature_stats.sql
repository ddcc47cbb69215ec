-- uses: current_creature_versions as creature_versions, parsed_creatures
SELECT creature_id, stat_hp, stat_attack, stat_defense, stat_special_attack, stat_special_defense,
    stat_speed, ingested_at
FROM parsed_creatures
WHERE six_stats IS NOT NULL
