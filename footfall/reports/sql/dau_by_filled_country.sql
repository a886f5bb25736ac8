SELECT event_date, country_code, count(DISTINCT distinct_id) AS users, count(*) AS events,
       count(country_code) - count(geoip_country_code) AS filled_events
FROM (
    SELECT *, last_value(geoip_country_code IGNORE NULLS) OVER history AS country_code
    FROM {{events}}
    WINDOW history AS (PARTITION BY distinct_id ORDER BY event_time)
)
GROUP BY ALL
