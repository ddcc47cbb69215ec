-- uses: bridge_creature_ability, type_entries, dim_ability
SELECT type_name, count(DISTINCT creature_id) AS creature_count, max(stat_speed) AS max_speed
FROM type_entries
JOIN bridge_creature_ability USING (creature_id)
JOIN dim_ability USING (ability_name)
WHERE is_primary AND type_name IS NOT NULL AND is_hidden AND NOT is_main_series
GROUP BY type_name
