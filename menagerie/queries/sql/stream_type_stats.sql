-- uses: agg_type_stats
SELECT * FROM agg_type_stats
