-- The keys and stamps of the event table after all staged rows are merged in at 2022-12-01.
SELECT DISTINCT distinct_id, event_time, TIMESTAMP '2022-12-01' AS dl_updated_at FROM {{keyed_staged_rows}}
UNION ALL
SELECT distinct_id, event_time, dl_updated_at FROM event_data ANTI JOIN staged_events USING (distinct_id, event_time)
