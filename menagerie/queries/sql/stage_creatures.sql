-- uses: dim_creature
SELECT d.* EXCLUDE (ingested_at),
    nullif((raw_payload -> '$.stats')::VARCHAR, 'null') AS stats_array,
    nullif((raw_payload -> '$.types')::VARCHAR, 'null') AS types_array,
    nullif((raw_payload -> '$.abilities')::VARCHAR, 'null') AS abilities_array,
    ingested_at
FROM dim_creature AS d
JOIN creature_versions AS v ON d.creature_id IS NOT DISTINCT FROM v.id
