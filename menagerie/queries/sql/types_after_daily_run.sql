-- uses: versions_after_daily_run
SELECT raw_payload ->> '$.name' AS type_name FROM versions_after_daily_run WHERE entity = 'types'
