-- uses: dim_creature, bridge_creature_ability
WITH RECURSIVE labels(creature_id, family_id) USING KEY (creature_id) AS (
    SELECT creature_id, creature_id FROM dim_creature WHERE creature_id IS NOT NULL
    UNION ALL
    SELECT holder.creature_id, min(offer.family_id)
    FROM (
        SELECT ability_name, min(family_id) AS family_id
        FROM labels
        JOIN bridge_creature_ability USING (creature_id)
        GROUP BY ability_name) AS offer
    JOIN bridge_creature_ability AS holder USING (ability_name)
    JOIN recurring.labels AS so_far ON so_far.creature_id = holder.creature_id
    WHERE offer.family_id < so_far.family_id
    GROUP BY holder.creature_id)
SELECT *, count(*) OVER (PARTITION BY family_id) AS family_size FROM labels
