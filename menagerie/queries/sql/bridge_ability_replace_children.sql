-- uses: bridge_creature_ability
SELECT * FROM bridge_creature_ability WHERE creature_id IS NOT NULL
