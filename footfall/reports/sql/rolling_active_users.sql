SELECT event_date + age::INT AS as_of_date,
       count(DISTINCT distinct_id) FILTER (age < 1) AS users_1d,
       count(DISTINCT distinct_id) FILTER (age < 7) AS users_7d,
       count(DISTINCT distinct_id) AS users_30d
FROM (SELECT *, unnest(range(30)) AS age FROM (SELECT DISTINCT event_date, distinct_id FROM {{events}}))
GROUP BY ALL
