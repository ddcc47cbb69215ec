-- uses: bridge_creature_type, bridge_creature_ability
WITH held AS (
    SELECT DISTINCT creature_id, type_name, ability_name
    FROM bridge_creature_type
    JOIN bridge_creature_ability USING (creature_id)
    WHERE type_name IS NOT NULL AND ability_name IS NOT NULL)
SELECT type_name, ability_name, pair_count, type_count, ability_count,
    pair_count * (SELECT count(DISTINCT creature_id) FROM held) / (type_count * ability_count)
        AS lift
FROM (SELECT type_name, ability_name, count(*) AS pair_count FROM held GROUP BY ALL)
JOIN (SELECT type_name, count(DISTINCT creature_id) AS type_count FROM held GROUP BY ALL)
    USING (type_name)
JOIN (SELECT ability_name, count(DISTINCT creature_id) AS ability_count FROM held GROUP BY ALL)
    USING (ability_name)
WHERE pair_count >= 3
