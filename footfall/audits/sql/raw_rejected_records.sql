SELECT path, position,
       CASE WHEN event_time IS NOT NULL THEN 'no_id' WHEN distinct_id IS NOT NULL THEN 'no_time'
            ELSE 'no_id_no_time' END AS reason,
       raw_id, raw_timestamp
FROM {{raw_records}}
WHERE distinct_id IS NULL OR event_time IS NULL
