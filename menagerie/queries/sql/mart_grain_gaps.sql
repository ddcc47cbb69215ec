-- uses: dim_creature, fact_creature_stats, bridge_creature_type, bridge_creature_ability
WITH problems(creature_id, problem, row_count) AS (
    SELECT creature_id, 'no_stats', 0
    FROM dim_creature ANTI JOIN fact_creature_stats USING (creature_id)
    UNION ALL
    SELECT creature_id, 'no_types', 0
    FROM dim_creature ANTI JOIN bridge_creature_type USING (creature_id)
    UNION ALL
    SELECT creature_id, 'no_abilities', 0
    FROM dim_creature ANTI JOIN bridge_creature_ability USING (creature_id)
    UNION ALL
    SELECT creature_id, if(primaries = 0, 'no_primary_type', 'several_primary_types'), primaries
    FROM (
        SELECT creature_id, count(*) FILTER (is_primary) AS primaries
        FROM bridge_creature_type
        GROUP BY creature_id)
    WHERE primaries <> 1
    UNION ALL
    SELECT creature_id, 'repeated_type', count(*)
    FROM bridge_creature_type
    GROUP BY creature_id, type_name
    HAVING count(type_name) > 1
    UNION ALL
    SELECT creature_id, 'repeated_ability', count(*)
    FROM bridge_creature_ability
    GROUP BY creature_id, ability_name
    HAVING count(ability_name) > 1)
SELECT creature_id, problem, sum(row_count)::BIGINT AS row_count
FROM problems
WHERE creature_id IS NOT NULL
GROUP BY creature_id, problem
