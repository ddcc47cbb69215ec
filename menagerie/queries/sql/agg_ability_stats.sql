-- uses: current_creature_versions as creature_versions, ability_entries, dim_ability
WITH holders AS (
    SELECT ability_name, creature_id, stat_total, bool_or(is_hidden) AS is_hidden
    FROM ability_entries
    WHERE creature_id IS NOT NULL
    GROUP BY ALL)
SELECT ability_name, count(creature_id) AS total_creatures,
    count(*) FILTER (is_hidden) AS hidden_creatures,
    round(100 * sum(stat_total) / count(stat_total)) / 100 AS avg_stat_total
FROM (SELECT DISTINCT ability_name FROM dim_ability WHERE ability_name IS NOT NULL)
LEFT JOIN holders USING (ability_name)
GROUP BY ability_name
