WITH marked AS (
    SELECT *, coalesce(event_time > lag(event_time) OVER history + INTERVAL 30 MINUTE, true) AS opens
    FROM (SELECT DISTINCT distinct_id, event_time FROM {{keyed_staged_rows}})
    WINDOW history AS (PARTITION BY distinct_id ORDER BY event_time)
)
SELECT distinct_id, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS events
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY distinct_id ORDER BY event_time) AS number FROM marked)
GROUP BY distinct_id, number
