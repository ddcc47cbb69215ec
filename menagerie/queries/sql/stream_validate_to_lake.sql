-- uses: judged_responses
SELECT entity, fetched_at::DATE AS lake_day,
    count(*) FILTER (verdict = 'valid') AS landed,
    sum(if(verdict = 'valid', strlen(payload), 0))::BIGINT AS landed_bytes,
    count(*) FILTER (verdict <> 'valid') AS quarantined
FROM judged_responses
GROUP BY ALL
