WITH versions AS (
    SELECT batch_date, distinct_id, event_time, event, uuid, (batch_date + 1)::TIMESTAMP AS stamp FROM {{staged_dedup}}
    UNION ALL
    SELECT NULL, distinct_id, event_time, event, uuid, dl_updated_at FROM event_data
)
SELECT batch_date, distinct_id, event_time,
       CASE WHEN row_number() OVER history = 1 THEN 'insert' ELSE 'update' END AS change_type,
       lag(event) OVER history AS old_event, lag(uuid) OVER history AS old_uuid, lag(stamp) OVER history AS old_stamp,
       event AS new_event, uuid AS new_uuid
FROM versions
WINDOW history AS (PARTITION BY distinct_id, event_time ORDER BY batch_date NULLS FIRST)
QUALIFY batch_date IS NOT NULL
