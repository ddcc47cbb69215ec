-- uses: listed_creatures
WITH fetches AS (
    SELECT *, TRY_CAST(regexp_extract(url, '(?:^|/)([0-9]{1,18})/*$', 1) AS BIGINT) AS fetched_id
    FROM api_responses
    WHERE entity = 'creatures' AND http_status = 200)
SELECT creature_id, listed_at, first(response_id ORDER BY fetched_at, response_id) AS response_id,
    date_diff('microsecond', listed_at, min(fetched_at)) // 1000000 AS lag_seconds
FROM listed_creatures
ANTI JOIN raw_creatures ON id = creature_id
LEFT JOIN fetches ON fetched_id = creature_id
    AND fetched_at BETWEEN listed_at AND listed_at + INTERVAL 1 HOUR
GROUP BY creature_id, listed_at
