-- uses: versions_after_daily_run
SELECT * FROM versions_after_daily_run WHERE entity = 'creatures'
