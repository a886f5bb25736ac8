SELECT event_month, geoip_country_code AS country_code, count(DISTINCT distinct_id) AS mau,
       count(DISTINCT (distinct_id, event_date)) AS user_days, observed_days,
       user_days / observed_days AS avg_dau, avg_dau / mau AS stickiness
FROM {{events}}
JOIN (SELECT event_month, count(DISTINCT event_date)::INT AS observed_days FROM {{events}} GROUP BY ALL)
USING (event_month)
GROUP BY event_month, country_code, observed_days
