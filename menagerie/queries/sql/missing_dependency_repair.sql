-- uses: identified_versions as documents, document_links, judged_responses
SELECT entity, id, count(DISTINCT source_id) AS creature_count, min(loaded_at) AS waiting_since,
    any_value(newest) AS repair_response_id
FROM document_links
ANTI JOIN ledger_rows USING (entity, id)
LEFT JOIN (
    SELECT entity, id, last(response_id ORDER BY fetched_at, response_id) AS newest
    FROM judged_responses
    WHERE verdict = 'valid'
    GROUP BY entity, id) USING (entity, id)
WHERE source_entity = 'creatures'
GROUP BY entity, id
