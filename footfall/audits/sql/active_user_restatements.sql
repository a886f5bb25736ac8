SELECT grain, period, load_date, count(*) AS added_users,
       (sum(count(*)) OVER by_load)::BIGINT AS known_users, (row_number() OVER by_load)::INT AS revision
FROM (SELECT grain, period, distinct_id, min(load_date) AS load_date FROM {{events_by_grain}} GROUP BY ALL)
GROUP BY grain, period, load_date
WINDOW by_load AS (PARTITION BY grain, period ORDER BY load_date)
