WITH incoming AS (
    SELECT * EXCLUDE (file_name, batch_start), TIMESTAMP '2022-11-25' AS dl_updated_at
    FROM {{staged_csv_read}}
    WHERE batch_start::DATE = DATE '2022-11-24' AND distinct_id IS NOT NULL AND event_time IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY distinct_id, event_time
        ORDER BY file, uuid, event, elements, geoip_city_name, geoip_continent_code, geoip_continent_name,
                 geoip_country_code, geoip_country_name, geoip_latitude, geoip_longitude,
                 geoip_subdivision_1_code, geoip_subdivision_1_name, geoip_time_zone
    ) = 1
)
SELECT * FROM incoming
UNION ALL BY NAME
SELECT * FROM event_data ANTI JOIN incoming USING (distinct_id, event_time)
