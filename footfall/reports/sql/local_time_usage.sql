SELECT isodow(wall_clock)::INT AS local_weekday, hour(wall_clock)::INT AS local_hour,
       count(*) AS events, count(DISTINCT distinct_id) AS users
FROM (
    SELECT distinct_id, timezone(name, timezone('UTC', event_time)) AS wall_clock
    FROM event_data LEFT JOIN pg_timezone_names() ON name = geoip_time_zone
)
GROUP BY ALL
