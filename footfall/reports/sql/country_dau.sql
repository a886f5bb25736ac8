-- The users of each known country and day.
SELECT geoip_country_code AS country_code, event_time::DATE AS event_date, count(DISTINCT distinct_id) AS dau
FROM event_data
WHERE geoip_country_code IS NOT NULL
GROUP BY ALL
