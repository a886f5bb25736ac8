WITH files AS (
    SELECT file_name, regexp_extract_all(content, '(?:"[^"]*"|[^"\r\n])+') AS found,
           try_strptime(regexp_extract(file_name, '^output_(\d{14})_.*\.csv$', 1), '%Y%m%d%H%M%S') AS batch_start
    FROM staged_files
), lines AS (
    SELECT file_name, batch_start, unnest(found) AS line, generate_subscripts(found, 1) AS number
    FROM files WHERE batch_start IS NOT NULL
), split AS (
    SELECT *, [nullif(CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
               FOR f IN regexp_extract_all(',' || line, ',((?:"[^"]*"|[^",])*)', 1)] AS fields
    FROM lines
), named AS (
    SELECT file_name, body.batch_start, map(head.fields, list_resize(body.fields, len(head.fields))) AS r,
           r['event_time'] AS raw_timestamp
    FROM split AS body JOIN split AS head USING (file_name)
    WHERE head.number = 1 AND body.number > 1 AND len(body.fields) = len(head.fields)
)
SELECT file_name, batch_start,
       try_cast(regexp_extract(r['distinct_id'], '^[0-9]+$') AS BIGINT) AS distinct_id,
       r['elements'] AS elements, r['event'] AS event, {{iso_instant}} AS event_time, r['file'] AS file,
       r['geoip_city_name'] AS geoip_city_name,
       r['geoip_continent_code'] AS geoip_continent_code, r['geoip_continent_name'] AS geoip_continent_name,
       r['geoip_country_code'] AS geoip_country_code, r['geoip_country_name'] AS geoip_country_name,
       try_cast(r['geoip_latitude'] AS DOUBLE) AS geoip_latitude,
       try_cast(r['geoip_longitude'] AS DOUBLE) AS geoip_longitude,
       r['geoip_subdivision_1_code'] AS geoip_subdivision_1_code,
       r['geoip_subdivision_1_name'] AS geoip_subdivision_1_name,
       r['geoip_time_zone'] AS geoip_time_zone, r['uuid'] AS uuid
FROM named
