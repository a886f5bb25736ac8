WITH runs (run_number, batch_date, run_time) AS (
    VALUES (1, DATE '2022-11-30', TIMESTAMP '2022-12-01'),
           (2, DATE '2022-11-25', TIMESTAMP '2022-11-26'),
           (3, DATE '2022-11-25', TIMESTAMP '2022-12-01')
), versions AS (
    SELECT *, written_by > min(written_by) OVER (PARTITION BY distinct_id, event_time) AS was_present
    FROM (
        SELECT 0 AS written_by, distinct_id, event_time, dl_updated_at FROM event_data
        UNION
        SELECT run_number, distinct_id, event_time, run_time FROM {{keyed_staged_rows}} JOIN runs USING (batch_date)
    )
), stamped AS (
    SELECT run_number, run_time, event_time
    FROM runs JOIN versions ON written_by <= run_number
    GROUP BY run_number, run_time, distinct_id, event_time
    HAVING arg_max(dl_updated_at, written_by)::DATE = run_time::DATE
), offered AS (
    SELECT run_number, run_time, grain, count(DISTINCT date_trunc(grain, event_time)) AS periods
    FROM stamped
    JOIN (SELECT grain, max(dl_updated_at) AS newest FROM {{stored_metrics}} GROUP BY grain) ON run_time >= newest
    GROUP BY ALL
), applied AS (
    SELECT * FROM offered QUALIFY run_time = max(run_time) OVER (PARTITION BY grain ORDER BY run_number)
)
SELECT run_number,
       (SELECT count(*) FROM staged_events
        WHERE batch_start::DATE = batch_date AND (distinct_id IS NULL OR event_time IS NULL)) AS rejected_rows,
       (SELECT count(*) FROM versions WHERE written_by = run_number AND NOT was_present) AS inserted_keys,
       (SELECT count(*) FROM versions WHERE written_by = run_number AND was_present) AS updated_keys,
       coalesce(max(periods) FILTER (grain = 'day'), 0) AS dau_rows_applied,
       coalesce(max(periods) FILTER (grain = 'month'), 0) AS mau_rows_applied
FROM runs LEFT JOIN applied USING (run_number)
GROUP BY run_number, batch_date
