-- uses: landed_creatures as documents, document_links
SELECT entity, id, lake_day, payload FROM documents
UNION ALL
SELECT * FROM valid_unknown_answers SEMI JOIN document_links USING (entity, id)
