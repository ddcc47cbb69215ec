-- uses: rated_type_members
SELECT type_name,
    row_number() OVER (
        PARTITION BY type_name ORDER BY stat_total DESC, creature_id)::INTEGER AS rank_no,
    creature_id, creature_name, stat_total
FROM rated_type_members
QUALIFY rank_no <= 5
