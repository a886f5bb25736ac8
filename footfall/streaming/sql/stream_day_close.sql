SELECT event_date, count(DISTINCT distinct_id) FILTER (batch_date < event_date + 2) AS dau,
       count(*) FILTER (batch_date >= event_date + 2) AS too_late_rows,
       (SELECT max(batch_start) FROM staged_events) >= event_date + 2 AS closed
FROM {{keyed_staged_rows}}
GROUP BY event_date
