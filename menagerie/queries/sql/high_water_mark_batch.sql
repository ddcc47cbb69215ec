-- uses: creature_versions_by_run as creature_versions, parsed_creatures
WITH stored AS (FROM parsed_creatures WHERE run_no = 2),
compared AS (
    SELECT n.creature_id, n.ingested_at, s.creature_id IS NOT NULL AS is_stored,
        (SELECT coalesce(max(ingested_at), TIMESTAMP '1900-01-01') FROM stored) AS high_water_mark,
        [name FOR name IN [
            if(n.creature_name IS DISTINCT FROM s.creature_name, 'creature_name', NULL),
            if(n.height IS DISTINCT FROM s.height, 'height', NULL),
            if(n.weight IS DISTINCT FROM s.weight, 'weight', NULL),
            if(n.base_experience IS DISTINCT FROM s.base_experience, 'base_experience', NULL)]
            IF name IS NOT NULL AND s.creature_id IS NOT NULL] AS changed_columns
    FROM parsed_creatures AS n
    LEFT JOIN stored AS s ON n.creature_id = s.creature_id
    WHERE n.run_no = 3)
SELECT creature_id, ingested_at, high_water_mark,
    CASE WHEN NOT is_stored THEN 'insert' WHEN len(changed_columns) > 0 THEN 'update' ELSE 'same'
    END AS change_kind,
    changed_columns
FROM compared
WHERE ingested_at > high_water_mark
