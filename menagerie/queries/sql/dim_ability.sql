-- uses: current_versions, boolean_words
SELECT id AS ability_id,
    raw_payload ->> '$.name' AS ability_name,
    meaning AS is_main_series,
    loaded_at AS ingested_at
FROM current_versions
LEFT JOIN boolean_words ON word = lower(raw_payload ->> '$.is_main_series')
WHERE entity = 'abilities'
