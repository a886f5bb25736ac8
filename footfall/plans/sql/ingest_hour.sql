SELECT distinct_id, nullif(elements, '""') AS elements, nullif(event, '') AS event, event_time, file,
       nullif(geoip_city_name, '') AS geoip_city_name,
       nullif(geoip_continent_code, '') AS geoip_continent_code,
       nullif(geoip_continent_name, '') AS geoip_continent_name,
       nullif(geoip_country_code, '') AS geoip_country_code,
       nullif(geoip_country_name, '') AS geoip_country_name,
       geoip_latitude, geoip_longitude,
       nullif(geoip_subdivision_1_code, '') AS geoip_subdivision_1_code,
       nullif(geoip_subdivision_1_name, '') AS geoip_subdivision_1_name,
       nullif(geoip_time_zone, '') AS geoip_time_zone,
       nullif(uuid, '') AS uuid
FROM {{raw_records}}
WHERE batch_start = TIMESTAMP '2022-10-31 23:00:00'
