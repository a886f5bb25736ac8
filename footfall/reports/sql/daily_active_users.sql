SELECT event_time::DATE AS event_date, count(DISTINCT distinct_id) AS cnt FROM event_data GROUP BY ALL
