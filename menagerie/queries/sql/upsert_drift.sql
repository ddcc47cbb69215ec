-- uses: upserted_rows
-- An id and a load time stand for one version, and so for all of its rows in a mart.
WITH marts AS (
    SELECT unnest(['dim_creature', 'dim_type', 'dim_ability', 'fact_creature_stats',
        'bridge_creature_type', 'bridge_creature_ability']) AS mart),
copies AS (
    SELECT mart, count(*) FILTER (is_held) AS held, count(*) FILTER (NOT is_held) AS due
    FROM (
        SELECT mart, row_key, creature_id, ingested_at, true AS is_held
        FROM upserted_rows WHERE deleted_in IS NULL
        UNION ALL
        SELECT mart, row_key, creature_id, ingested_at, false
        FROM mart_rows_by_run WHERE run_no = 3)
    GROUP BY mart, row_key, creature_id, ingested_at)
SELECT mart, coalesce(sum(held), 0)::BIGINT AS stored_rows,
    coalesce(sum(greatest(held - due, 0)), 0)::BIGINT AS stale_rows,
    coalesce(sum(greatest(due - held, 0)), 0)::BIGINT AS missing_rows
FROM marts
LEFT JOIN copies USING (mart)
GROUP BY mart
