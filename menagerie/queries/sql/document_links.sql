-- Reads whichever rows (entity, id, raw_payload, loaded_at) the using file has named documents.
WITH mentions AS (
    SELECT entity AS source_entity, id AS source_id, loaded_at, 'types' AS entity,
        unnest(json_extract_string(raw_payload, '$.types[*].type.url')) AS url
    FROM documents AS d WHERE d.entity = 'creatures'
    UNION ALL
    SELECT entity, id, loaded_at, 'abilities',
        unnest(json_extract_string(raw_payload, '$.abilities[*].ability.url'))
    FROM documents WHERE entity = 'creatures'
    UNION ALL
    SELECT entity, id, loaded_at, 'creatures',
        unnest(json_extract_string(raw_payload, '$.creatures[*].creature.url'))
    FROM documents WHERE entity <> 'creatures')
SELECT *, TRY_CAST(regexp_extract(url, '(?:^|/)([0-9]{1,18})/*$', 1) AS BIGINT) AS id
FROM mentions
WHERE id IS NOT NULL
