-- uses: identified_versions
WITH mentions AS (
    SELECT id AS creature_id, 'types' AS target,
        unnest(json_extract(raw_payload, '$.types[*].type')) AS link
    FROM identified_versions WHERE entity = 'creatures'
    UNION ALL
    SELECT id, 'abilities', unnest(json_extract(raw_payload, '$.abilities[*].ability'))
    FROM identified_versions WHERE entity = 'creatures'),
names AS (SELECT entity, id, raw_payload ->> '$.name' AS current_name FROM identified_versions)
SELECT entity, id, current_name, link ->> '$.name' AS linked_name,
    count(DISTINCT creature_id) AS creature_count
FROM mentions
JOIN names ON entity = target
    AND id = TRY_CAST(regexp_extract(link ->> '$.url', '(?:^|/)([0-9]{1,18})/*$', 1) AS BIGINT)
WHERE linked_name IS DISTINCT FROM current_name
GROUP BY ALL
