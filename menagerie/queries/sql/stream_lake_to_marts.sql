-- uses: creatures_after_streaming as creature_versions, type_entries, ability_entries
SELECT creature_id, 'type' AS link_kind, type_name AS link_name, type_slot AS link_slot
FROM type_entries
UNION ALL
SELECT creature_id, 'ability', ability_name, ability_slot FROM ability_entries
