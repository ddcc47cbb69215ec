-- uses: dim_creature, dim_type, dim_ability
-- uses: fact_creature_stats, bridge_creature_type, bridge_creature_ability
SELECT 'dim_creature' AS mart, creature_id AS entity_id, ingested_at,
    unnest(['creature_id', 'creature_name', 'height', 'weight']) AS column_name,
    unnest([creature_id::VARCHAR, creature_name, height::VARCHAR, weight::VARCHAR]) AS cell
FROM dim_creature
UNION ALL
SELECT 'dim_type', type_id, ingested_at,
    unnest(['type_id', 'type_name']), unnest([type_id::VARCHAR, type_name])
FROM dim_type
UNION ALL
SELECT 'dim_ability', ability_id, ingested_at,
    unnest(['ability_id', 'ability_name']), unnest([ability_id::VARCHAR, ability_name])
FROM dim_ability
UNION ALL
SELECT 'fact_creature_stats', creature_id, ingested_at,
    unnest(['creature_id', 'stat_hp']), unnest([creature_id::VARCHAR, stat_hp::VARCHAR])
FROM fact_creature_stats
UNION ALL
SELECT 'bridge_creature_type', creature_id, ingested_at,
    unnest(['creature_id', 'type_name']), unnest([creature_id::VARCHAR, type_name])
FROM bridge_creature_type
UNION ALL
SELECT 'bridge_creature_ability', creature_id, ingested_at,
    unnest(['creature_id', 'ability_name']), unnest([creature_id::VARCHAR, ability_name])
FROM bridge_creature_ability
