-- uses: ledger_rows
WITH loads AS (SELECT entity, loaded_at, loaded_at::DATE AS load_day FROM ledger_rows),
calendar AS (
    SELECT entity, unnest(generate_series(
        min(load_day), (SELECT max(load_day) FROM loads), INTERVAL 1 DAY))::DATE AS load_day
    FROM loads
    GROUP BY entity),
averaged AS (
    SELECT entity, load_day, count(loaded_at) AS row_count,
        if(count(*) OVER week = 7, avg(count(loaded_at)) OVER week, NULL) AS moving_avg
    FROM calendar
    LEFT JOIN loads USING (entity, load_day)
    GROUP BY entity, load_day
    WINDOW week AS (PARTITION BY entity ORDER BY load_day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING))
SELECT *, coalesce(row_count < moving_avg * 0.5, false) AS is_anomaly FROM averaged
