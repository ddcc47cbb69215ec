-- uses: landed_creatures as documents, document_links
WITH wanted AS (
    SELECT 'creatures' AS entity, creature_id AS id FROM listed_creatures
    UNION SELECT entity, id FROM document_links)
SELECT entity, id, url, response_id, verdict,
    (SELECT coalesce(list(field_path ORDER BY field_path), [])
        FROM contract_violations AS v WHERE v.response_id = a.response_id) AS field_paths
FROM unknown_answers AS a
JOIN wanted USING (entity, id)
WHERE verdict <> 'valid'
