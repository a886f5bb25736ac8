-- The events whose coordinates are a real position.
SELECT * FROM {{events}}
WHERE geoip_latitude BETWEEN -90 AND 90 AND geoip_longitude BETWEEN -180 AND 180
  AND NOT (geoip_latitude = 0 AND geoip_longitude = 0)
