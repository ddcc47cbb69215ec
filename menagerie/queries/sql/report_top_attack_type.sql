-- uses: agg_type_stats
SELECT type_name, total_creatures, avg_attack
FROM agg_type_stats
ORDER BY avg_attack DESC NULLS LAST, type_name NULLS LAST
LIMIT 1
