SELECT date_trunc('month', dl_updated_at)::DATE AS load_month, column_name, count(*) AS total_rows,
       count(*) - count(value) AS null_rows, count(*) FILTER (value = '') AS empty_rows,
       count(DISTINCT value) AS distinct_values, max(length(value))::INT AS max_length
FROM event_data UNPIVOT INCLUDE NULLS (
    value FOR column_name IN (
        elements, event, file, uuid, geoip_city_name, geoip_continent_code, geoip_continent_name,
        geoip_country_code, geoip_country_name, geoip_subdivision_1_code, geoip_subdivision_1_name, geoip_time_zone
    )
)
GROUP BY ALL
