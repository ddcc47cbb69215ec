WITH numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY id ORDER BY loaded_at, source_file, raw_payload) AS place
    FROM raw_creatures),
streaks AS (
    SELECT *, place - row_number() OVER (PARTITION BY id, raw_payload ORDER BY place) AS streak
    FROM numbered)
SELECT id, raw_payload, arg_max(source_file, place) AS source_file, max(loaded_at) AS loaded_at,
    min(loaded_at) AS first_loaded_at, count(*) AS copies
FROM streaks
GROUP BY id, raw_payload, streak
