SELECT uuid, count(*) AS copies, count(DISTINCT distinct_id) AS users, count(DISTINCT event_time::DATE) AS days,
       min(event_time) AS first_time, max(event_time) AS last_time,
       first(distinct_id ORDER BY event_time, distinct_id) AS first_user
FROM event_data
WHERE uuid <> ''
GROUP BY uuid
HAVING copies > 1
