-- The staged rows that have both a user and a time.
SELECT *, batch_start::DATE AS batch_date, event_time::DATE AS event_date
FROM staged_events
WHERE distinct_id IS NOT NULL AND event_time IS NOT NULL
