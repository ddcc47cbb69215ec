WITH tries AS (
    SELECT *, fetched_at - lag(fetched_at) OVER (PARTITION BY entity, url ORDER BY fetched_at)
        > INTERVAL 20 SECOND AS opens
    FROM api_responses),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY entity, url ORDER BY fetched_at) AS burst
    FROM tries)
SELECT entity, url, min(fetched_at) AS started_at, max(fetched_at) AS ended_at,
    count(*) AS attempts, count(*) FILTER (http_status = 200) > 0 AS succeeded,
    NOT succeeded AND attempts >= 5 AS exhausted
FROM numbered
GROUP BY entity, url, burst
