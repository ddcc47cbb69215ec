-- uses: current_creature_versions as creature_versions, parsed_creatures
SELECT creature_id, creature_name, height, weight, base_experience, ingested_at
FROM parsed_creatures
