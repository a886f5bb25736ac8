SELECT 'event_data' AS table_name, 17 AS column_count, count(*) AS row_count,
       min(event_time)::DATE AS first_period, max(dl_updated_at) AS newest_stamp
FROM event_data
UNION ALL
SELECT unnest(['dau', 'mau']), 3, 1, DATE '2022-01-01', TIMESTAMP '2022-01-01'
