-- uses: current_versions
SELECT id AS type_id, raw_payload ->> '$.name' AS type_name, loaded_at AS ingested_at
FROM current_versions
WHERE entity = 'types'
