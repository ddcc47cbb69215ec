-- uses: current_links
WITH pairs AS (
    FROM (
        SELECT source_id AS ability_id, id AS creature_id, true AS is_listed
        FROM current_links WHERE source_entity = 'abilities')
    FULL JOIN (
        SELECT id AS ability_id, source_id AS creature_id, true AS is_claimed
        FROM current_links WHERE entity = 'abilities') USING (ability_id, creature_id)
    LEFT JOIN (
        SELECT DISTINCT id AS creature_id, true AS is_loaded FROM raw_creatures
    ) USING (creature_id))
SELECT id AS ability_id,
    count(*) FILTER (is_listed AND is_claimed) AS agreed,
    count(*) FILTER (is_claimed AND is_listed IS NULL) AS claimed_only,
    count(*) FILTER (is_listed AND is_claimed IS NULL AND is_loaded) AS roster_only,
    count(*) FILTER (is_listed AND is_loaded IS NULL) AS not_loaded
FROM documents
LEFT JOIN pairs ON pairs.ability_id = id
WHERE entity = 'abilities'
GROUP BY id
