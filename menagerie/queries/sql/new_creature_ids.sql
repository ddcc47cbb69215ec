-- uses: listed_creatures
SELECT creature_id, min(url) AS url, count(*) AS listings, min(listed_at) AS first_listed_at
FROM listed_creatures
ANTI JOIN raw_creatures ON id = creature_id
GROUP BY creature_id
