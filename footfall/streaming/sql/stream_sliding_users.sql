SELECT time_bucket(INTERVAL 15 MINUTE, event_time) - to_minutes(earlier) AS window_start,
       window_start + INTERVAL 1 HOUR AS window_end,
       count(DISTINCT distinct_id) AS users, count(DISTINCT (distinct_id, event_time)) AS events
FROM (SELECT *, unnest([0, 15, 30, 45]) AS earlier FROM {{keyed_staged_rows}})
GROUP BY window_start
