SELECT (row_number() OVER (ORDER BY count(*) DESC, event))::INT AS rank, event, count(*) AS events,
       count(DISTINCT distinct_id) AS users, count(*) / sum(count(*)) OVER () AS share
FROM event_data
WHERE event IS NOT NULL
GROUP BY event
QUALIFY rank <= 10
