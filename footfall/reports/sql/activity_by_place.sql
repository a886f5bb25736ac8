SELECT 4 - bit_count(grouping(geoip_continent_code, geoip_country_code, geoip_subdivision_1_code, geoip_city_name))::INT
           AS level,
       geoip_continent_code AS continent_code, geoip_country_code AS country_code,
       geoip_subdivision_1_code AS subdivision_code, geoip_city_name AS city_name,
       count(*) AS events, count(DISTINCT distinct_id) AS users
FROM event_data
GROUP BY ROLLUP (geoip_continent_code, geoip_country_code, geoip_subdivision_1_code, geoip_city_name)
HAVING count(*) > 0
