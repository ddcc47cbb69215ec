SELECT entity || strftime(fetched_at, '/year=%Y/month=%m/day=%d') AS partition_dir,
    translate(body, chr(10) || chr(13), '') AS payload
FROM api_responses
WHERE http_status = 200 AND json_type(TRY_CAST(body AS JSON)) = 'OBJECT'
