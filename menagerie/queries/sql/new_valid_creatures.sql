-- uses: judged_responses
SELECT entity, id, TRY_CAST(body AS JSON) AS raw_payload, fetched_at AS loaded_at
FROM judged_responses
ANTI JOIN raw_creatures USING (id)
WHERE entity = 'creatures' AND verdict = 'valid' AND id IS NOT NULL
