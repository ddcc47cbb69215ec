-- uses: contract_violations
SELECT *,
    TRY_CAST(regexp_extract(url, '(?:^|/)([0-9]{1,18})/*$', 1) AS BIGINT) AS id,
    translate(body, chr(10) || chr(13), '') AS payload,
    CASE
        WHEN regexp_full_match(coalesce(body, ''), '[ \t\r\n]*') THEN 'empty'
        WHEN json_type(TRY_CAST(body AS JSON)) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
        WHEN response_id IN (SELECT response_id FROM contract_violations) THEN 'invalid'
        ELSE 'valid'
    END AS verdict
FROM api_responses
WHERE http_status = 200
