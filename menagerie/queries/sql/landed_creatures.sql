-- uses: valid_unknown_answers, listed_creatures
SELECT *, TRY_CAST(payload AS JSON) AS raw_payload, NULL AS loaded_at
FROM valid_unknown_answers
WHERE entity = 'creatures' AND id IN (SELECT creature_id FROM listed_creatures)
