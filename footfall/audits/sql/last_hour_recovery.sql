SELECT event_time::DATE AS event_date,
       count(DISTINCT (distinct_id, event_time)) AS events,
       events - count(DISTINCT (distinct_id, event_time)) FILTER (hour(pull_time) < 23) AS lost_events,
       count(DISTINCT distinct_id) AS dau,
       count(DISTINCT distinct_id) FILTER (hour(pull_time) < 23) AS dau_without_last_hour
FROM {{raw_records}}
WHERE distinct_id IS NOT NULL AND event_time IS NOT NULL
GROUP BY event_date
