SELECT *, TRY_CAST(regexp_extract(url, '(?:^|/)([0-9]{1,18})/*$', 1) AS BIGINT) AS creature_id
FROM api_listing
WHERE creature_id IS NOT NULL
