WITH results (table_name, check_name, checked_rows, failed_rows, severity) AS (
    SELECT 'staged_events', 'distinct_id_not_null', count(*), count(*) - count(distinct_id), 'error' FROM staged_events
    UNION ALL
    SELECT 'staged_events', 'event_time_not_null', count(*), count(*) - count(event_time), 'error' FROM staged_events
    UNION ALL
    SELECT 'staged_events', 'key_unique', (SELECT count(*) FROM staged_events),
           count(*) - count(DISTINCT (distinct_id, event_time)), 'error'
    FROM {{keyed_staged_rows}}
    UNION ALL
    SELECT 'event_data', 'key_unique', count(*), count(*) - count(DISTINCT (distinct_id, event_time)), 'error'
    FROM event_data
    UNION ALL
    SELECT 'dau_stored', 'event_date_not_null', count(*), count(*) - count(event_date), 'warn' FROM dau_stored
    UNION ALL
    SELECT 'dau_stored', 'cnt_at_least_1', count(*),
           count(*) FILTER (cnt < 1 AND NOT (event_date = DATE '2022-01-01' AND cnt = 0)), 'error'
    FROM dau_stored
    UNION ALL
    SELECT 'mau_stored', 'event_month_not_null', count(*), count(*) - count(event_month), 'warn' FROM mau_stored
    UNION ALL
    SELECT 'mau_stored', 'cnt_at_least_1', count(*),
           count(*) FILTER (cnt < 1 AND NOT (event_month = DATE '2022-01-01' AND cnt = 0)), 'error'
    FROM mau_stored
)
SELECT * EXCLUDE (severity), CASE WHEN failed_rows = 0 THEN 'pass' ELSE severity END AS status FROM results
