-- uses: current_creature_versions as creature_versions, type_entries
SELECT creature_id, type_name, type_slot, is_primary, ingested_at FROM type_entries
