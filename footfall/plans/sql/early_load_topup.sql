WITH runs (run_number, run_time) AS (
    VALUES (1, TIMESTAMP '2022-11-25 01:00:00'), (2, TIMESTAMP '2022-11-26')
), versions AS (
    SELECT 0 AS written_by, distinct_id, event_time, dl_updated_at FROM event_data
    UNION
    SELECT run_number, distinct_id, event_time, run_time
    FROM {{keyed_staged_rows}} JOIN runs ON batch_start < run_time
    WHERE batch_date = DATE '2022-11-25'
), after_run AS (
    SELECT run_number, run_time, distinct_id, event_time, arg_max(dl_updated_at, written_by) AS stamp
    FROM runs JOIN versions ON written_by <= run_number
    WHERE run_time >= (SELECT max(dl_updated_at) FROM dau_stored)
    GROUP BY ALL
), written AS (
    SELECT run_number, event_time::DATE AS event_date, count(DISTINCT distinct_id) AS cnt
    FROM after_run
    GROUP BY run_number, event_date
    HAVING bool_or(stamp::DATE = run_time::DATE)
)
SELECT written.*,
       coalesce(lag(written.cnt) OVER (PARTITION BY event_date ORDER BY run_number), dau_stored.cnt) AS previous_cnt
FROM written LEFT JOIN dau_stored USING (event_date)
