SELECT distinct_id, min(event_time) AS first_time, max(event_time) AS last_time,
       count(DISTINCT event_date)::INT AS active_days,
       first(event ORDER BY event_time DESC, event) FILTER (event IS NOT NULL) AS last_event,
       first(geoip_country_code ORDER BY event_time DESC, geoip_country_code)
           FILTER (geoip_country_code IS NOT NULL) AS last_country
FROM {{keyed_staged_rows}}
GROUP BY distinct_id
