-- uses: current_creature_versions
WITH files AS (
    SELECT DISTINCT source_file,
        TRY_CAST(regexp_extract(source_file, '/extract_([0-9]{1,10})\.jsonl$', 1) AS BIGINT)
            AS extracted
    FROM raw_creatures),
in_force AS (FROM current_creature_versions JOIN files USING (source_file)),
freshest AS (
    FROM raw_creatures JOIN files USING (source_file)
    QUALIFY row_number() OVER (
        PARTITION BY id
        ORDER BY extracted DESC NULLS LAST, loaded_at DESC, source_file DESC, raw_payload DESC) = 1)
SELECT id AS creature_id, c.source_file AS current_file, f.source_file AS freshest_file,
    f.extracted - c.extracted AS seconds_behind, c.raw_payload <> f.raw_payload AS payload_differs
FROM in_force AS c
JOIN freshest AS f USING (id)
WHERE c.extracted < f.extracted
