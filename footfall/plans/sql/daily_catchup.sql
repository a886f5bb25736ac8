-- Follows the runs one by one: the event table as each leaves it, and the counts that each writes.
WITH runs AS (
    SELECT DISTINCT batch_start::DATE AS batch_day, (batch_start::DATE + 1)::TIMESTAMP AS run_time FROM staged_events
), versions AS (
    SELECT distinct_id, event_time, dl_updated_at, DATE '-infinity' AS batch_date FROM event_data
    UNION ALL
    SELECT distinct_id, event_time, (batch_date + 1)::TIMESTAMP, batch_date FROM {{keyed_staged_rows}}
), after_run AS (
    SELECT run_time, distinct_id, event_time, arg_max(dl_updated_at, batch_date) AS stamp
    FROM runs JOIN versions ON batch_date <= batch_day
    GROUP BY ALL
), counted AS (
    SELECT grain, period, count(DISTINCT distinct_id) AS cnt, run_time
    FROM (
        SELECT *, unnest(['day', 'month']) AS grain,
               unnest([event_time::DATE, date_trunc('month', event_time)::DATE]) AS period
        FROM after_run
    )
    GROUP BY grain, period, run_time
    HAVING bool_or(stamp::DATE = run_time::DATE)
), written AS (
    SELECT grain, period, arg_max(cnt, run_time) AS cnt, max(run_time) AS dl_updated_at
    FROM counted JOIN (SELECT grain, max(dl_updated_at) AS newest FROM {{stored_metrics}} GROUP BY grain) USING (grain)
    WHERE run_time >= newest
    GROUP BY grain, period
)
SELECT * FROM written
UNION ALL
SELECT * FROM {{stored_metrics}} ANTI JOIN written USING (grain, period)
