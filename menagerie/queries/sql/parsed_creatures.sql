-- Reads whichever ledger rows the using file has named creature_versions.
WITH unfolded AS (
    SELECT *, [
        {'name': s ->> '$.stat.name', 'value': TRY_CAST(s ->> '$.base_stat' AS INTEGER)}
        FOR s IN json_extract(raw_payload, '$.stats[*]')] AS stats
    FROM creature_versions)
SELECT * EXCLUDE (id, raw_payload, loaded_at, stats),
    id AS creature_id,
    loaded_at AS ingested_at,
    raw_payload ->> '$.name' AS creature_name,
    TRY_CAST(raw_payload ->> '$.height' AS INTEGER) AS height,
    TRY_CAST(raw_payload ->> '$.weight' AS INTEGER) AS weight,
    TRY_CAST(raw_payload ->> '$.base_experience' AS INTEGER) AS base_experience,
    CASE WHEN len(stats) > 0 THEN [
        coalesce(list_sum([s.value FOR s IN stats IF s.name = wanted]), 0)::BIGINT
        FOR wanted IN ['hp', 'attack', 'defense', 'special-attack', 'special-defense', 'speed']]
    END AS six_stats,
    six_stats[1] AS stat_hp,
    six_stats[2] AS stat_attack,
    six_stats[3] AS stat_defense,
    six_stats[4] AS stat_special_attack,
    six_stats[5] AS stat_special_defense,
    six_stats[6] AS stat_speed,
    list_sum(six_stats)::BIGINT AS stat_total,
    json_extract(raw_payload, '$.types[*]') AS type_entries,
    json_extract(raw_payload, '$.abilities[*]') AS ability_entries
FROM unfolded
