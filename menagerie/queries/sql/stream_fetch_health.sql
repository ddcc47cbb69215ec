SELECT entity, date_trunc('hour', fetched_at) AS window_start, count(*) AS responses,
    count(*) FILTER (http_status IS DISTINCT FROM 200) AS failed,
    count(*) FILTER (http_status = 200
        AND regexp_replace(coalesce(body, ''), '[ \t\r\n]', '', 'g') IN ('', '{}', '[]', 'null'))
        AS silent_empty,
    (failed + silent_empty) / responses AS bad_share
FROM api_responses
GROUP BY entity, window_start
