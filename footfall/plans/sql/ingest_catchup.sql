SELECT batch_start, files, skipped_files,
       count(position) AS records,
       count(position) - count(distinct_id) AS records_without_id,
       count(position) - count(event_time) AS records_without_time,
       count(DISTINCT distinct_id) AS users
FROM (
    SELECT date_trunc('hour', pull_time) AS batch_start, count(*) AS files,
           count(*) FILTER (status <> 'ok') AS skipped_files
    FROM {{classified_files}} WHERE pull_time IS NOT NULL GROUP BY ALL
)
LEFT JOIN {{raw_records}} USING (batch_start)
GROUP BY ALL
