-- uses: parsed_creatures
SELECT c.*,
    entry ->> '$.type.name' AS type_name,
    TRY_CAST(entry ->> '$.slot' AS INTEGER) AS type_slot,
    type_slot = 1 AS is_primary
FROM (SELECT *, unnest(type_entries) AS entry FROM parsed_creatures) AS c
