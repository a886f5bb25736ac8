-- Every raw record that has a time, once for its day and once for its month.
SELECT *, unnest(['day', 'month']) AS grain, unnest([event_time::DATE, date_trunc('month', event_time)::DATE]) AS period
FROM {{raw_records}}
WHERE event_time IS NOT NULL
