-- uses: data_test_suite
WITH failed AS (FROM data_test_suite WHERE NOT passed),
held_back AS (
    SELECT count(*) > 0 AS is_held
    FROM failed
    WHERE mart IN ('dim_type', 'bridge_creature_type', 'fact_creature_stats')
      AND NOT (test_name = 'relationships' AND column_name = 'creature_id')),
tested AS (
    SELECT mart, count(*) FILTER (NOT passed)::INTEGER AS failed_tests
    FROM data_test_suite
    GROUP BY mart)
SELECT mart, if(failed_tests > 0, 'failed_tests', 'ok') AS status, failed_tests,
    count(ingested_at) AS row_count, max(ingested_at) AS max_ingested_at
FROM tested
LEFT JOIN (FROM tested_cells WHERE ends_with(column_name, '_id')) USING (mart)
GROUP BY mart, failed_tests
UNION ALL
SELECT 'agg_type_stats', if(is_held, 'skipped', 'ok'), 0,
    if(is_held, NULL, (SELECT count(*) FROM (SELECT DISTINCT type_name FROM dim_type))), NULL
FROM held_back
