-- uses: unique_key_failures, not_null_failures, relationship_failures, stat_bounds_failures
WITH declared(mart, column_names, test_names) AS (VALUES
    ('dim_creature', ['creature_id', 'creature_name'], ['unique', 'not_null']),
    ('dim_creature', ['height', 'weight'], ['not_null']),
    ('dim_type', ['type_id', 'type_name'], ['unique', 'not_null']),
    ('dim_ability', ['ability_id', 'ability_name'], ['unique', 'not_null']),
    ('fact_creature_stats', ['creature_id'], ['unique', 'not_null', 'relationships']),
    ('fact_creature_stats', ['stat_hp'], ['not_null']),
    ('fact_creature_stats', ['stats'], ['stats_within_bounds']),
    ('bridge_creature_type', ['creature_id', 'type_name'], ['not_null', 'relationships']),
    ('bridge_creature_ability', ['creature_id', 'ability_name'], ['not_null', 'relationships'])),
tests AS (
    SELECT mart, column_name, unnest(test_names) AS test_name
    FROM (SELECT *, unnest(column_names) AS column_name FROM declared)),
found(mart, column_name, test_name, weight) AS (
    SELECT mart, column_name, 'unique', 1 FROM unique_key_failures
    UNION ALL SELECT mart, column_name, 'not_null', 1 FROM not_null_failures
    UNION ALL SELECT mart, column_name, 'relationships', row_count FROM relationship_failures
    UNION ALL SELECT 'fact_creature_stats', 'stats', 'stats_within_bounds', 1
    FROM stat_bounds_failures)
SELECT mart, column_name, test_name, coalesce(sum(weight), 0)::BIGINT AS failures,
    failures = 0 AS passed
FROM tests
LEFT JOIN found USING (mart, column_name, test_name)
GROUP BY mart, column_name, test_name
