-- uses: dim_creature, bridge_creature_type
SELECT row_number() OVER (
        ORDER BY weight DESC NULLS LAST, creature_id, type_name NULLS LAST)::INTEGER AS rank_no,
    creature_name, weight, type_name AS primary_type
FROM dim_creature
JOIN bridge_creature_type USING (creature_id)
WHERE is_primary
QUALIFY rank_no <= 5
