-- uses: new_valid_creatures as documents, document_links, ledger_rows
SELECT entity, id, min(url) AS url, count(DISTINCT source_id) AS creature_count
FROM document_links
ANTI JOIN ledger_rows USING (entity, id)
GROUP BY entity, id
