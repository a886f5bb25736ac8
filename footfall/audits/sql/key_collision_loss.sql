SELECT event, count(DISTINCT (distinct_id, event_time, uuid)) AS sent, count(*) FILTER (place = 1) AS kept,
       sent - kept AS lost
FROM (
    SELECT *, row_number() OVER (PARTITION BY distinct_id, event_time ORDER BY file, uuid, event) AS place
    FROM {{keyed_staged_rows}}
)
GROUP BY event
