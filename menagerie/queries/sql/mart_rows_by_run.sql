-- uses: creature_versions_by_run as creature_versions, type_entries, ability_entries
-- What a full build of each keyed mart would give at each run.
SELECT 'dim_creature' AS mart, creature_id::VARCHAR AS row_key, * FROM parsed_creatures
UNION ALL BY NAME
SELECT 'fact_creature_stats' AS mart, creature_id::VARCHAR AS row_key, *
FROM parsed_creatures
WHERE six_stats IS NOT NULL
UNION ALL BY NAME
SELECT 'bridge_creature_type' AS mart, creature_id || ' ' || type_name AS row_key, *
FROM type_entries
UNION ALL BY NAME
SELECT 'bridge_creature_ability' AS mart, creature_id || ' ' || ability_name AS row_key, *
FROM ability_entries
UNION ALL BY NAME
SELECT if(entity = 'types', 'dim_type', 'dim_ability') AS mart, id::VARCHAR AS row_key, run_no,
    loaded_at AS ingested_at
FROM versions_by_run
WHERE entity <> 'creatures'
