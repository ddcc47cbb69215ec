-- uses: identified_versions as documents, document_links
SELECT DISTINCT source_entity, source_id, entity, id FROM document_links
