SELECT * EXCLUDE (pull_time, batch_start, raw_timestamp, previous_id),
       CASE WHEN elements LIKE '[%' THEN json_array_length(elements)::INT END AS element_count
FROM {{raw_records}}
