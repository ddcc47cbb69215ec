-- uses: upserted_rows
WITH lifetimes AS (
    SELECT mart, run_no AS inserted_in, deleted_in FROM upserted_rows
    UNION ALL
    SELECT 'agg_type_stats', run_no, run_no + 1
    FROM (
        SELECT DISTINCT run_no, raw_payload ->> '$.name'
        FROM versions_by_run
        WHERE entity = 'types')),
runs AS (
    SELECT run_no, unnest(['dim_creature', 'dim_type', 'dim_ability', 'fact_creature_stats',
        'bridge_creature_type', 'bridge_creature_ability', 'agg_type_stats']) AS mart
    FROM (SELECT unnest([1, 2, 3, 4]) AS run_no))
SELECT run_no, mart,
    count(*) FILTER (deleted_in = run_no) AS rows_deleted,
    count(*) FILTER (inserted_in = run_no) AS rows_inserted,
    count(*) FILTER (inserted_in <= run_no AND coalesce(deleted_in > run_no, true)) AS row_count
FROM runs
LEFT JOIN lifetimes USING (mart)
GROUP BY run_no, mart
