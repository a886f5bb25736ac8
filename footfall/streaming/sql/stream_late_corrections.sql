WITH known AS (SELECT DISTINCT event_date AS day, distinct_id AS known_id FROM {{events}})
SELECT event_date, count(DISTINCT (distinct_id, event_time)) AS late_events,
       count(DISTINCT distinct_id) AS late_users,
       count(DISTINCT distinct_id) FILTER (known_id IS NULL) AS added_users,
       (SELECT count(*) FROM known WHERE day = event_date) AS known_users,
       max(batch_start) AS last_batch
FROM {{keyed_staged_rows}} LEFT JOIN known ON day = event_date AND known_id = distinct_id
WHERE event_date < batch_date
GROUP BY event_date
