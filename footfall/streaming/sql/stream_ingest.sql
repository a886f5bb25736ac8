SELECT path, position, batch_start, distinct_id, event_time, event, uuid FROM {{raw_records}}
