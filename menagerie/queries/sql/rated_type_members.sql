-- uses: current_creature_versions as creature_versions, type_entries
SELECT DISTINCT type_name, creature_id, creature_name, six_stats, stat_total
FROM type_entries
WHERE type_name IS NOT NULL AND creature_id IS NOT NULL AND six_stats IS NOT NULL
