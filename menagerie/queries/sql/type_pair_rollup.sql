-- uses: current_creature_versions as creature_versions, type_entries
WITH typed AS (
    SELECT creature_id, stat_attack, stat_defense,
        min(type_name) FILTER (type_slot = 1) AS primary_type,
        min(type_name) FILTER (type_slot = 2) AS secondary_type
    FROM type_entries
    WHERE creature_id IS NOT NULL AND six_stats IS NOT NULL
    GROUP BY ALL)
SELECT CASE grouping(primary_type, secondary_type) WHEN 0 THEN 'pair' WHEN 1 THEN 'primary'
        ELSE 'all' END AS grain,
    primary_type, secondary_type, count(*) AS creature_count,
    round(100 * sum(stat_attack) / count(*)) / 100 AS avg_attack,
    round(100 * sum(stat_defense) / count(*)) / 100 AS avg_defense
FROM typed
WHERE primary_type IS NOT NULL
GROUP BY ROLLUP (primary_type, secondary_type)
