WITH located AS (
    SELECT distinct_id, event_time, geoip_country_code AS country_code, geoip_subdivision_1_code AS subdivision_code,
           geoip_city_name AS city_name
    FROM event_data
    WHERE geoip_country_code IS NOT NULL AND geoip_city_name IS NOT NULL
), islands AS (
    SELECT *, row_number() OVER history - row_number() OVER in_place AS island
    FROM located
    WINDOW history AS (PARTITION BY distinct_id ORDER BY event_time),
           in_place AS (PARTITION BY distinct_id, country_code, subdivision_code, city_name ORDER BY event_time)
)
SELECT distinct_id, min(event_time) AS valid_from,
       lead(min(event_time)) OVER (PARTITION BY distinct_id ORDER BY min(event_time)) AS valid_to,
       country_code, subdivision_code, city_name, count(*) AS events
FROM islands
GROUP BY distinct_id, country_code, subdivision_code, city_name, island
