-- uses: entities, ledger_rows
SELECT entity, max(loaded_at) AS last_loaded_at, count(loaded_at) AS last_load_rows,
    floor(date_diff('microsecond', last_loaded_at, TIMESTAMP '2025-05-01') / 1e6)::BIGINT
        AS age_seconds,
    CASE WHEN age_seconds <= 86400 THEN 'pass' WHEN age_seconds <= 259200 THEN 'warn' ELSE 'error'
    END AS status
FROM entities
LEFT JOIN (FROM ledger_rows QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY entity))
    USING (entity)
GROUP BY entity
