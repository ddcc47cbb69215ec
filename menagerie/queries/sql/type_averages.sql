-- uses: type_entries
-- The using file also provides dim_type.
SELECT t.type_name,
    count(DISTINCT creature_id) AS total_creatures,
    round(100 * sum(stat_hp) / count(stat_hp)) / 100 AS avg_hp,
    round(100 * sum(stat_attack) / count(stat_hp)) / 100 AS avg_attack,
    round(100 * sum(stat_defense) / count(stat_hp)) / 100 AS avg_defense,
    round(100 * sum(stat_speed) / count(stat_hp)) / 100 AS avg_speed
FROM (SELECT DISTINCT type_name FROM dim_type) AS t
LEFT JOIN (FROM type_entries WHERE creature_id IS NOT NULL) AS e ON e.type_name = t.type_name
GROUP BY t.type_name
