-- uses: current_links, damage_matrix
WITH factors AS (
    SELECT source_id AS creature_id, attacker_id, product(multiplier) AS factor
    FROM current_links
    JOIN damage_matrix ON entity = 'types' AND id = defender_id
    GROUP BY ALL)
SELECT creature_id,
    count(*) FILTER (factor > 1)::INTEGER AS weak_count,
    count(*) FILTER (factor > 0 AND factor < 1)::INTEGER AS resist_count,
    count(*) FILTER (factor = 0)::INTEGER AS immune_count,
    max(factor) AS worst_factor,
    first(attacker_id ORDER BY factor DESC, attacker_id) AS worst_attacker_id
FROM factors
GROUP BY creature_id
