-- uses: current_links
WITH RECURSIVE reached(entity, id, hops) USING KEY (entity, id) AS (
    SELECT entity, id, 0
    FROM documents
    WHERE entity = 'creatures' AND loaded_at = (SELECT max(loaded_at) FROM raw_creatures)
    UNION ALL
    SELECT DISTINCT l.entity, l.id, r.hops + 1
    FROM reached AS r
    JOIN current_links AS l ON l.source_entity = r.entity AND l.source_id = r.id
    ANTI JOIN recurring.reached AS seen ON seen.entity = l.entity AND seen.id = l.id)
SELECT entity, id, hops, loaded_at IS NOT NULL AS is_loaded
FROM reached
LEFT JOIN documents USING (entity, id)
