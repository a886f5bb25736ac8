SELECT batch_date, * EXCLUDE (batch_start, batch_date, event_date), count(*) OVER same_key AS copies
FROM {{keyed_staged_rows}}
WINDOW same_key AS (PARTITION BY batch_date, distinct_id, event_time)
QUALIFY row_number() OVER (
    same_key
    ORDER BY file, uuid, event, elements, geoip_city_name, geoip_continent_code, geoip_continent_name,
             geoip_country_code, geoip_country_name, geoip_latitude, geoip_longitude,
             geoip_subdivision_1_code, geoip_subdivision_1_name, geoip_time_zone
) = 1
