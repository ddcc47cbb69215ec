-- uses: agg_type_stats, type_entries
WITH strongest AS (
    SELECT (row_number() OVER (ORDER BY avg_attack DESC NULLS LAST, type_name NULLS LAST))::INTEGER
        AS rank_no, type_name, total_creatures, avg_attack
    FROM agg_type_stats
    QUALIFY rank_no <= 5)
SELECT rank_no, type_name, total_creatures, avg_attack, max(loaded_at) AS last_ingested_at,
    count(id) AS ledger_rows, count(DISTINCT source_file) AS source_files
FROM strongest
LEFT JOIN (SELECT DISTINCT type_name, creature_id FROM type_entries) USING (type_name)
LEFT JOIN raw_creatures ON id = creature_id
GROUP BY ALL
