-- uses: versions_by_month
SELECT * FROM versions_by_month WHERE entity = 'creatures' AND id IS NOT NULL
