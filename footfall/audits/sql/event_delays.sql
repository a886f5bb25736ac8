-- The events with the seconds from each to its pull; null if the file name gives no pull time.
SELECT *,
       (epoch_us(try_strptime(regexp_extract(file, '^(\d{8}-\d{6})\.json$', 1), '%Y%m%d-%H%M%S'))
           - epoch_us(event_time)) / 1e6 AS delay
FROM {{events}}
