-- uses: versions_around_withdrawal
SELECT * FROM versions_around_withdrawal WHERE entity = 'creatures'
