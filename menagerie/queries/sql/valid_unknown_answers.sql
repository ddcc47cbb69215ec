-- uses: unknown_answers
SELECT entity, id, fetched_at::DATE AS lake_day, payload
FROM unknown_answers
WHERE verdict = 'valid'
