-- uses: entities, load_lake_to_ledger
WITH runs AS (
    SELECT unnest([1, 2, 3]) AS run_no, entity, if(entity = 'abilities', 2, 1) AS arrives_in,
        (SELECT count(*) FROM ledger_rows AS l WHERE l.entity = e.entity) AS given,
        (SELECT count(*) FROM load_lake_to_ledger AS l WHERE l.entity = e.entity) AS waiting,
        entity IN (SELECT entity FROM lake_rows) AS has_files
    FROM entities AS e)
SELECT run_no, entity,
    CASE
        WHEN run_no < arrives_in OR NOT has_files THEN 'no_source'
        WHEN run_no = arrives_in AND waiting > 0 THEN 'appended'
        ELSE 'up_to_date'
    END AS status,
    if(run_no = arrives_in, waiting, 0) AS rows_appended,
    given + if(run_no >= arrives_in, waiting, 0) AS ledger_rows
FROM runs
