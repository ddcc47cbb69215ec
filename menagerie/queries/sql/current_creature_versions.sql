SELECT * FROM raw_creatures
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY loaded_at DESC, source_file DESC, raw_payload DESC) = 1
