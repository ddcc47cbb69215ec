-- uses: creature_versions_by_load as creature_versions, parsed_creatures
WITH changes AS (
    SELECT *, json_array(creature_name, height, weight, base_experience)::VARCHAR AS state
    FROM parsed_creatures
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY creature_id ORDER BY ingested_at))
SELECT creature_id, row_number() OVER timeline::INTEGER AS version_no,
    creature_name, height, weight, base_experience,
    ingested_at AS valid_from, lead(ingested_at) OVER timeline AS valid_to
FROM changes
WINDOW timeline AS (PARTITION BY creature_id ORDER BY ingested_at)
