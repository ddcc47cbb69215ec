SELECT * FROM raw_creatures
WHERE id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY id, loaded_at ORDER BY source_file DESC, raw_payload DESC) = 1
