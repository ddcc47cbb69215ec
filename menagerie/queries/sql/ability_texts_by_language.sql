-- uses: identified_versions
WITH lists AS (
    SELECT id, raw_payload ->> '$.generation.name' AS generation_name,
        unnest([true, false]) AS is_effect,
        unnest([json_extract(raw_payload, '$.effect_entries[*]'),
            json_extract(raw_payload, '$.flavor_text_entries[*]')]) AS entries
    FROM identified_versions
    WHERE entity = 'abilities'),
texts AS (
    SELECT *, unnest(entries) AS entry, generate_subscripts(entries, 1) AS place FROM lists)
SELECT id AS ability_id, entry ->> '$.language.name' AS language_name, generation_name,
    first(entry ->> '$.effect' ORDER BY place) FILTER (is_effect) AS effect,
    first(entry ->> '$.short_effect' ORDER BY place) FILTER (is_effect) AS short_effect,
    last(entry ->> '$.flavor_text' ORDER BY place) FILTER (NOT is_effect) AS flavor_text,
    count(*) FILTER (NOT is_effect)::INTEGER AS flavor_count
FROM texts
WHERE language_name IS NOT NULL
GROUP BY ALL
