SELECT *,
       (epoch_us(checked_at) - epoch_us(newest_stamp)) // 1000000 AS age_seconds,
       CASE WHEN newest_stamp >= checked_at - INTERVAL 24 HOUR THEN 'pass' ELSE 'error' END AS status
FROM (
    SELECT checked_at, (SELECT max(dl_updated_at) FROM event_data WHERE dl_updated_at <= checked_at) AS newest_stamp
    FROM generate_series(TIMESTAMP '2022-08-01 12:00', TIMESTAMP '2022-11-30 12:00', INTERVAL 1 DAY) AS t (checked_at)
)
