-- uses: creature_versions_by_month as creature_versions, type_entries
SELECT snapshot_month, type_name,
    count(DISTINCT creature_id) AS total_creatures,
    round(100 * sum(stat_hp) / count(stat_hp)) / 100 AS avg_hp,
    round(100 * sum(stat_attack) / count(stat_hp)) / 100 AS avg_attack,
    round(100 * sum(stat_defense) / count(stat_hp)) / 100 AS avg_defense,
    round(100 * sum(stat_speed) / count(stat_hp)) / 100 AS avg_speed
FROM (
    SELECT DISTINCT snapshot_month, raw_payload ->> '$.name' AS type_name
    FROM versions_by_month
    WHERE entity = 'types')
LEFT JOIN type_entries USING (snapshot_month, type_name)
GROUP BY snapshot_month, type_name
