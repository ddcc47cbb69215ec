-- uses: entities, unloaded_lines
WITH visible AS (
    SELECT run_no, r.entity, load_order, count(*) FILTER (is_document) AS documents,
        min(source_file) FILTER (NOT is_document) AS bad_file
    FROM (SELECT *, unnest([1, 2]) AS run_no FROM entities) AS r
    LEFT JOIN unloaded_lines AS l ON l.entity = r.entity
        AND (run_no = 2 OR source_file[len(l.entity) + 2:] < 'year=2025/month=05/day=04')
    GROUP BY ALL),
attempts AS (
    SELECT *, CASE
        WHEN count(bad_file) OVER (PARTITION BY run_no ORDER BY load_order
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) > 0 THEN 'not_attempted'
        WHEN bad_file IS NOT NULL THEN 'failed'
        ELSE 'loaded'
    END AS status
    FROM visible),
progress AS (
    SELECT *, max(if(status = 'loaded', documents, 0)) OVER (
        PARTITION BY entity ORDER BY run_no) AS gained
    FROM attempts)
SELECT run_no, entity, status,
    gained - lag(gained, 1, 0) OVER (PARTITION BY entity ORDER BY run_no) AS rows_appended,
    if(status = 'failed', bad_file, NULL) AS first_bad_file,
    gained + (SELECT count(*) FROM ledger_rows AS l WHERE l.entity = p.entity) AS ledger_rows
FROM progress AS p
