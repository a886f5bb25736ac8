SELECT grouping(event_month) = 0 AS by_month, grouping(geoip_country_code) = 0 AS by_country,
       grouping(event) = 0 AS by_event, event_month, geoip_country_code AS country_code, event,
       count(*) AS events, count(DISTINCT distinct_id) AS users
FROM {{events}}
GROUP BY CUBE (event_month, geoip_country_code, event)
HAVING count(*) > 0
