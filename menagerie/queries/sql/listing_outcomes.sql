-- uses: new_creature_ids, unknown_answers
WITH tries AS (
    SELECT TRY_CAST(regexp_extract(url, '(?:^|/)([0-9]{1,18})/*$', 1) AS BIGINT) AS creature_id,
        count(*) AS try_count
    FROM api_responses
    WHERE entity = 'creatures'
    GROUP BY creature_id)
SELECT creature_id, first_listed_at, coalesce(try_count, 0) AS requests,
    coalesce(verdict, if(try_count IS NULL, 'not_requested', 'not_answered')) AS outcome
FROM new_creature_ids
LEFT JOIN tries USING (creature_id)
LEFT JOIN unknown_answers ON entity = 'creatures' AND id = creature_id
