SELECT lag_days, count(*) AS user_days, count(DISTINCT event_date) AS event_days,
       sum(count(*)) OVER (ORDER BY lag_days) / sum(count(*)) OVER () AS known_share
FROM (
    SELECT event_date, (min(load_date) - event_date)::INT AS lag_days
    FROM {{events}} GROUP BY event_date, distinct_id
)
GROUP BY lag_days
