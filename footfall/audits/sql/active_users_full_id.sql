SELECT grain, period, count(DISTINCT raw_id) AS full_id_users, count(DISTINCT distinct_id) AS short_id_users
FROM {{raw_records_by_grain}}
WHERE raw_id <> ''
GROUP BY ALL
