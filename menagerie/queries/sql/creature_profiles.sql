-- uses: bridge_creature_type, bridge_creature_ability
SELECT creature_id, creature_name, height, weight, stat_total,
    coalesce(t.names, []) AS type_names, coalesce(a.names, []) AS ability_names,
    coalesce(hidden, 0) AS hidden_abilities
FROM parsed_creatures
LEFT JOIN (
    SELECT creature_id, list(type_name ORDER BY type_slot NULLS LAST, type_name)
        FILTER (type_name IS NOT NULL) AS names
    FROM bridge_creature_type
    GROUP BY creature_id) AS t USING (creature_id)
LEFT JOIN (
    SELECT creature_id, count(*) FILTER (is_hidden) AS hidden,
        list(ability_name ORDER BY ability_slot NULLS LAST, ability_name)
            FILTER (ability_name IS NOT NULL) AS names
    FROM bridge_creature_ability
    GROUP BY creature_id) AS a USING (creature_id)
WHERE creature_id IS NOT NULL
