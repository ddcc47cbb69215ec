-- uses: current_creature_versions as creature_versions, parsed_creatures
WITH stats AS (
    SELECT creature_id, unnest(six_stats) AS stat, generate_subscripts(six_stats, 1) AS place,
        unnest(['stat_hp', 'stat_attack', 'stat_defense', 'stat_special_attack',
            'stat_special_defense', 'stat_speed']) AS stat_column
    FROM parsed_creatures)
SELECT creature_id, list(stat_column ORDER BY place) AS bad_columns,
    list(stat ORDER BY place) AS bad_values
FROM stats
WHERE stat NOT BETWEEN 1 AND 255
GROUP BY creature_id
