-- uses: versions_by_run
SELECT * FROM versions_by_run WHERE entity = 'creatures'
