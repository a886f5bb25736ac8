SELECT event_month, lat_cell, lon_cell, count(*) AS events, count(DISTINCT distinct_id) AS users,
       first(geoip_city_name ORDER BY city_rows DESC, geoip_city_name) AS top_city
FROM (
    SELECT *, floor(2 * geoip_latitude)::INT AS lat_cell, floor(2 * geoip_longitude)::INT AS lon_cell,
           count(geoip_city_name) OVER (PARTITION BY event_month, lat_cell, lon_cell, geoip_city_name) AS city_rows
    FROM {{positioned_events}}
)
GROUP BY ALL
