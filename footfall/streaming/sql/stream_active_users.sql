SELECT grain, period, count(DISTINCT distinct_id) AS cnt
FROM {{raw_records_by_grain}}
WHERE distinct_id IS NOT NULL
GROUP BY ALL
