-- The paths of the three document shapes, each with its kind. A question mark means optional.
WITH listed(entity, kind, paths) AS (VALUES
    ('creatures', 'int', ['id', 'height', 'weight', 'abilities[].slot', 'stats[].base_stat',
        'stats[].effort', 'types[].slot']),
    ('creatures', 'int?', ['base_experience']),
    ('creatures', 'str', ['name']),
    ('creatures', 'bool', ['abilities[].is_hidden']),
    ('creatures', 'list', ['abilities', 'stats', 'types']),
    ('creatures', 'object', ['abilities[]', 'stats[]', 'types[]']),
    ('creatures', 'link', ['abilities[].ability', 'stats[].stat', 'types[].type']),
    ('types', 'int', ['id', 'creatures[].slot']),
    ('types', 'str', ['name']),
    ('types', 'list', ['creatures']),
    ('types', 'object', ['damage_relations', 'creatures[]']),
    ('types', 'link', ['creatures[].creature']),
    ('types', 'links', ['damage_relations.' || name FOR name IN [
        'no_damage_to', 'half_damage_to', 'double_damage_to',
        'no_damage_from', 'half_damage_from', 'double_damage_from']]),
    ('abilities', 'int', ['id', 'creatures[].slot']),
    ('abilities', 'str', ['name', 'effect_entries[].effect', 'flavor_text_entries[].flavor_text']),
    ('abilities', 'str?', ['effect_entries[].short_effect']),
    ('abilities', 'bool', ['is_main_series', 'creatures[].is_hidden']),
    ('abilities', 'list', ['effect_entries', 'flavor_text_entries', 'creatures']),
    ('abilities', 'object', ['effect_entries[]', 'flavor_text_entries[]', 'creatures[]']),
    ('abilities', 'link', ['generation', 'effect_entries[].language', 'creatures[].creature',
        'flavor_text_entries[].language', 'flavor_text_entries[].version_group'])),
fields AS (SELECT entity, kind, '$.' || unnest(paths) AS path FROM listed),
links AS (
    SELECT entity, path || if(kind = 'links', '[]', '') AS path FROM fields WHERE kind LIKE 'link%')
SELECT entity, path, if(kind = 'links', 'list', rtrim(kind, '?')) AS kind,
    ends_with(kind, '?') AS is_optional
FROM fields
WHERE kind <> 'link'
UNION ALL SELECT entity, path, 'object', false FROM links
UNION ALL SELECT entity, path || unnest(['.name', '.url']), 'str', false FROM links
