SELECT 'creatures' AS entity, * FROM raw_creatures
UNION ALL SELECT 'types', * FROM raw_types
UNION ALL SELECT 'abilities', * FROM raw_abilities
