-- uses: identified_versions
WITH kinds AS (FROM identified_versions WHERE entity = 'types'),
lists AS (
    SELECT id, raw_payload, unnest([0, 0.5, 2, 0, 0.5, 2])::DOUBLE AS factor,
        unnest(['no_damage_to', 'half_damage_to', 'double_damage_to',
            'no_damage_from', 'half_damage_from', 'double_damage_from']) AS list_name
    FROM kinds),
stated AS (
    SELECT id, ends_with(list_name, '_to') AS attacks, factor,
        TRY_CAST(regexp_extract(
            unnest(json_extract_string(
                raw_payload -> ('$.damage_relations.' || list_name), '$[*].url')),
            '(?:^|/)([0-9]{1,18})/*$', 1) AS BIGINT) AS other
    FROM lists),
factors AS (
    SELECT *,
        coalesce((SELECT min(factor) FROM stated
            WHERE attacks AND id = attacker_id AND other = defender_id), 1) AS multiplier,
        coalesce((SELECT min(factor) FROM stated
            WHERE NOT attacks AND id = defender_id AND other = attacker_id), 1) AS mirror_multiplier
    FROM (SELECT id AS attacker_id, unnest(list(id) OVER ()) AS defender_id FROM kinds))
SELECT *, multiplier = mirror_multiplier AS is_consistent FROM factors
