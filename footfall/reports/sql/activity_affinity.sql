WITH done AS (
    SELECT *, count(*) OVER (PARTITION BY event) AS days
    FROM (SELECT DISTINCT distinct_id, event_date, event FROM {{events}} WHERE event IS NOT NULL)
)
SELECT a.event AS event_a, b.event AS event_b, count(*) AS days_both, a.days AS days_a, b.days AS days_b,
       count(*) * (SELECT count(DISTINCT (distinct_id, event_date)) FROM done) / (a.days * b.days) AS lift
FROM done AS a JOIN done AS b USING (distinct_id, event_date)
WHERE a.event < b.event
GROUP BY a.event, b.event, a.days, b.days
