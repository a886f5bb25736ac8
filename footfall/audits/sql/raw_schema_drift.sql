SELECT raw_key,
       regexp_replace(replace(raw_key, '$', ''), '^timestamp$', 'event_time') AS column_name,
       column_name IN (
           'distinct_id', 'elements', 'event', 'event_time', 'geoip_city_name', 'geoip_continent_code',
           'geoip_continent_name', 'geoip_country_code', 'geoip_country_name', 'geoip_latitude', 'geoip_longitude',
           'geoip_subdivision_1_code', 'geoip_subdivision_1_name', 'geoip_time_zone', 'uuid'
       ) AS declared,
       count(*) AS records, count(DISTINCT path) AS files,
       string_agg(DISTINCT kind, ',' ORDER BY kind) AS json_types,
       min(pull_time) AS first_pull, max(pull_time) AS last_pull
FROM (
    SELECT *, CASE WHEN type = 'VARCHAR' THEN 'string' WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                   ELSE lower(type) END AS kind
    FROM {{raw_members}}
    WHERE raw_key IS NOT NULL
    QUALIFY place = max(place) OVER (PARTITION BY path, position, raw_key)
)
GROUP BY raw_key
