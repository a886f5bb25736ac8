SELECT grain, period, count(DISTINCT distinct_id) AS cnt, TIMESTAMP '2022-11-25' AS dl_updated_at
FROM {{events_by_grain}}
GROUP BY grain, period
