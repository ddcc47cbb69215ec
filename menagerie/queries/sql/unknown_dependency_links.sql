-- uses: ledger_rows as documents, document_links
SELECT DISTINCT entity, id, url
FROM document_links
ANTI JOIN documents USING (entity, id)
WHERE source_entity = 'creatures'
