-- The weeks in which each user was active, with the first of them.
SELECT DISTINCT distinct_id, date_trunc('week', event_time)::DATE AS week_start,
       date_trunc('week', min(event_time) OVER (PARTITION BY distinct_id))::DATE AS cohort_week
FROM event_data
