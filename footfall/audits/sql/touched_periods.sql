SELECT load_date, grain, period, count(*) AS loaded_rows,
       (sum(count(*)) OVER (PARTITION BY grain, period ORDER BY load_date))::BIGINT AS period_rows
FROM {{events_by_grain}}
GROUP BY load_date, grain, period
