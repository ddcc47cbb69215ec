-- uses: parsed_creatures, boolean_words
SELECT c.*,
    entry ->> '$.ability.name' AS ability_name,
    meaning AS is_hidden,
    TRY_CAST(entry ->> '$.slot' AS INTEGER) AS ability_slot
FROM (SELECT *, unnest(ability_entries) AS entry FROM parsed_creatures) AS c
LEFT JOIN boolean_words ON word = lower(entry ->> '$.is_hidden')
