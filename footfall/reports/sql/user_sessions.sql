WITH marked AS (
    SELECT *, coalesce(event_time > lag(event_time) OVER history + INTERVAL 30 MINUTE, true) AS opens
    FROM event_data
    WINDOW history AS (PARTITION BY distinct_id ORDER BY event_time)
)
SELECT distinct_id, number::INT AS session_number, min(event_time) AS session_start, max(event_time) AS session_end,
       count(*) AS events,
       first(event ORDER BY event_time) AS entry_event, last(event ORDER BY event_time) AS exit_event
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY distinct_id ORDER BY event_time) AS number FROM marked)
GROUP BY distinct_id, number
