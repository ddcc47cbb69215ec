-- uses: dim_creature, fact_creature_stats
SELECT d.* EXCLUDE (ingested_at), f.* EXCLUDE (creature_id, ingested_at), d.ingested_at
FROM dim_creature AS d
LEFT JOIN fact_creature_stats AS f ON d.creature_id = f.creature_id
WHERE d.creature_id IS NOT NULL
