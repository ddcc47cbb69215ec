-- uses: current_creature_versions as creature_versions, ability_entries
SELECT creature_id, ability_name, is_hidden, ability_slot, ingested_at FROM ability_entries
