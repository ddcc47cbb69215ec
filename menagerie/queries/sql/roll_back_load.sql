-- uses: creature_versions_around_withdrawal as creature_versions, type_entries, ability_entries
WITH marts(mart, entity) AS (
    VALUES ('dim_creature', 'creatures'), ('dim_type', 'types'), ('dim_ability', 'abilities'),
        ('fact_creature_stats', 'creatures'), ('bridge_creature_type', 'creatures'),
        ('bridge_creature_ability', 'creatures')),
affected AS (
    SELECT mart, id AS entity_id
    FROM versions_around_withdrawal JOIN marts USING (entity)
    WHERE loaded_at::DATE = DATE '2025-04-28'),
mart_rows(name, run_no, id, loaded_at) AS (
    SELECT mart, run_no, id, loaded_at
    FROM versions_around_withdrawal JOIN marts USING (entity)
    WHERE mart LIKE 'dim%'
    UNION ALL
    SELECT 'fact_creature_stats', run_no, creature_id, ingested_at
    FROM parsed_creatures
    WHERE six_stats IS NOT NULL
    UNION ALL SELECT 'bridge_creature_type', run_no, creature_id, ingested_at FROM type_entries
    UNION ALL SELECT 'bridge_creature_ability', run_no, creature_id, ingested_at FROM ability_entries)
SELECT mart, entity_id,
    count(*) FILTER (run_no = 1) AS rows_before,
    count(*) FILTER (run_no = 2) AS rows_after,
    max(loaded_at) FILTER (run_no = 2) AS ingested_at
FROM affected
LEFT JOIN mart_rows ON name = mart AND id IS NOT DISTINCT FROM entity_id
GROUP BY ALL
