WITH moves AS (
    SELECT distinct_id, lag(event_time) OVER history AS from_time, event_time AS to_time,
           radians(lag(geoip_latitude) OVER history) AS lat1, radians(lag(geoip_longitude) OVER history) AS lon1,
           radians(geoip_latitude) AS lat2, radians(geoip_longitude) AS lon2
    FROM {{positioned_events}}
    WINDOW history AS (PARTITION BY distinct_id ORDER BY event_time)
)
SELECT distinct_id, from_time, to_time,
       6371 * acos(greatest(-1, least(1, sin(lat1) * sin(lat2) + cos(lat1) * cos(lat2) * cos(lon2 - lon1))))
           AS distance_km,
       distance_km / ((epoch_us(to_time) - epoch_us(from_time)) / 3.6e9) AS speed_kmh
FROM moves
WHERE distance_km > 500 AND speed_kmh > 1000
