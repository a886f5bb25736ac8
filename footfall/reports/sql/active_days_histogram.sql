SELECT event_month, active_days, count(*) AS users,
       (sum(count(*)) OVER (PARTITION BY event_month ORDER BY active_days DESC))::BIGINT AS users_at_least,
       count(*) / sum(count(*)) OVER (PARTITION BY event_month) AS share
FROM (SELECT event_month, distinct_id, count(DISTINCT event_date)::INT AS active_days FROM {{events}} GROUP BY ALL)
GROUP BY event_month, active_days
