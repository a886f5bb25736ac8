SELECT date_trunc('month', event_time)::DATE AS event_month, count(DISTINCT distinct_id) AS cnt
FROM event_data
GROUP BY ALL
