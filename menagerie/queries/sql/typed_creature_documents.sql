-- uses: judged_responses
WITH accepted AS (FROM judged_responses WHERE entity = 'creatures' AND verdict = 'valid'),
cells AS (
    SELECT response_id, text, regexp_extract(path, '\w+$') AS field,
        regexp_extract(path, '(\w+)\[', 1) AS list_name,
        TRY_CAST(regexp_extract(field_path, '\d+') AS INTEGER) AS place,
        CASE text WHEN 'true' THEN 1 WHEN 'false' THEN 0 ELSE TRY_CAST(text AS BIGINT) END AS whole,
        lower(text) IN ('1', '1.0', 't', 'y', 'true', 'yes', 'on') AS flag
    FROM declared_values
    SEMI JOIN accepted USING (response_id)),
objects AS (
    SELECT response_id, list_name, place, max(text) FILTER (field = 'name') AS name,
        max(flag) FILTER (field = 'is_hidden') AS is_hidden,
        map_from_entries(list((field, whole))) AS ints
    FROM cells
    GROUP BY ALL),
lists AS (
    SELECT response_id,
        list({'name': name, 'base_stat': ints['base_stat'], 'effort': ints['effort']}
            ORDER BY place)
            FILTER (list_name = 'stats') AS stats,
        list({'name': name, 'slot': ints['slot']} ORDER BY place)
            FILTER (list_name = 'types') AS type_slots,
        list({'name': name, 'is_hidden': is_hidden, 'slot': ints['slot']} ORDER BY place)
            FILTER (list_name = 'abilities') AS ability_slots
    FROM objects
    GROUP BY response_id)
SELECT response_id, ints['id'] AS creature_id, name AS creature_name, ints['height'] AS height,
    ints['weight'] AS weight, ints['base_experience'] AS base_experience,
    coalesce(stats, []) AS stats, coalesce(type_slots, []) AS type_slots,
    coalesce(ability_slots, []) AS ability_slots,
    list_sort(list_distinct([k FOR k IN json_keys(body) IF k NOT IN (
        'id', 'name', 'height', 'weight', 'base_experience', 'abilities', 'stats', 'types')]))
        AS extra_fields
FROM accepted
JOIN lists USING (response_id)
JOIN objects USING (response_id)
WHERE list_name = ''
