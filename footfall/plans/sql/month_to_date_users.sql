WITH user_days AS (SELECT DISTINCT event_month, event_date AS day, distinct_id FROM {{events}})
SELECT event_date,
       count(*) FILTER (day = event_date) AS dau,
       count(DISTINCT distinct_id) FILTER (day <= event_date)
           - count(DISTINCT distinct_id) FILTER (day < event_date) AS first_in_month,
       count(DISTINCT distinct_id) FILTER (day <= event_date) AS month_to_date,
       count(DISTINCT distinct_id) AS mau
FROM (SELECT DISTINCT event_month, day AS event_date FROM user_days) JOIN user_days USING (event_month)
GROUP BY event_date
