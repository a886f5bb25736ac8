SELECT reader, event_time::DATE AS event_date, count(*) AS events, count(DISTINCT distinct_id) AS users,
       count(*) FILTER (dl_updated_at = TIMESTAMP '2022-12-01') AS loaded_rows, max(dl_updated_at) AS newest_stamp
FROM (
    SELECT unnest(['stopped', 'overlapping']) AS reader, distinct_id, event_time, dl_updated_at FROM event_data
    UNION ALL
    SELECT 'after', * FROM {{merged_events}}
)
GROUP BY ALL
