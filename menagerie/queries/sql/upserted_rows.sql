-- uses: mart_rows_by_run
-- Every row that a run inserts into a keyed mart, with the run that deletes it again, if any.
WITH inserted AS (
    FROM mart_rows_by_run AS o
    WHERE ingested_at > (
        SELECT coalesce(max(ingested_at), '-infinity')
        FROM mart_rows_by_run AS earlier
        WHERE earlier.mart = o.mart AND earlier.run_no < o.run_no))
SELECT *, (
    SELECT min(run_no)
    FROM inserted AS later
    WHERE later.mart = i.mart AND later.row_key = i.row_key AND later.run_no > i.run_no
) AS deleted_in
FROM inserted AS i
