-- The cleaned records of all readable pull files.
WITH last_values AS (
    SELECT path, position, pull_time, coalesce(replace(raw_key, '$', ''), '') AS name,
           last(value ORDER BY place) AS value
    FROM {{raw_members}} GROUP BY ALL
), objects AS (
    SELECT path, position, pull_time, map(list(name), list(value)) AS r FROM last_values GROUP BY ALL
), texts AS (
    SELECT *, r['distinct_id'] ->> '$' AS raw_id, r['timestamp'] ->> '$' AS raw_timestamp FROM objects
)
SELECT path, position, pull_time, date_trunc('hour', pull_time) AS batch_start, raw_id, raw_timestamp,
       r['previous_id'] ->> '$' AS previous_id,
       try_cast(left(regexp_replace(raw_id, '[^0-9]', '', 'g'), 4) AS BIGINT) AS distinct_id,
       nullif(r['elements']::VARCHAR, 'null') AS elements,
       r['event'] ->> '$' AS event,
       {{iso_instant}} AS event_time,
       split_part(path, '/', 2) AS file,
       r['geoip_city_name'] ->> '$' AS geoip_city_name,
       r['geoip_continent_code'] ->> '$' AS geoip_continent_code,
       r['geoip_continent_name'] ->> '$' AS geoip_continent_name,
       r['geoip_country_code'] ->> '$' AS geoip_country_code,
       r['geoip_country_name'] ->> '$' AS geoip_country_name,
       try_cast(r['geoip_latitude'] ->> '$' AS DOUBLE) AS geoip_latitude,
       try_cast(r['geoip_longitude'] ->> '$' AS DOUBLE) AS geoip_longitude,
       r['geoip_subdivision_1_code'] ->> '$' AS geoip_subdivision_1_code,
       r['geoip_subdivision_1_name'] ->> '$' AS geoip_subdivision_1_name,
       r['geoip_time_zone'] ->> '$' AS geoip_time_zone,
       r['uuid'] ->> '$' AS uuid
FROM texts
