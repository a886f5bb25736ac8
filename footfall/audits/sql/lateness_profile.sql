SELECT load_date,
       CASE WHEN delay IS NULL THEN 'unknown' WHEN delay < 0 THEN 'future' WHEN delay < 3600 THEN 'under_1h'
            WHEN delay < 86400 THEN 'under_1d' WHEN delay < 7 * 86400 THEN 'under_7d' ELSE 'older' END AS delay_band,
       count(*) AS events, count(DISTINCT distinct_id) AS users,
       count(*) / sum(count(*)) OVER (PARTITION BY load_date) AS share
FROM {{event_delays}}
GROUP BY load_date, delay_band
