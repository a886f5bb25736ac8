SELECT from_event, to_event, count(*) AS transitions, count(DISTINCT distinct_id) AS users,
       count(*) / sum(count(*)) OVER (PARTITION BY from_event) AS share
FROM (
    SELECT distinct_id, event AS from_event, lead(event) OVER history AS to_event
    FROM event_data
    WHERE event IS NOT NULL
    WINDOW history AS (PARTITION BY distinct_id ORDER BY event_time)
    QUALIFY lead(event_time) OVER history <= event_time + INTERVAL 30 MINUTE
)
GROUP BY from_event, to_event
