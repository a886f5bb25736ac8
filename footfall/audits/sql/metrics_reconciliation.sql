SELECT grain, period, cnt AS stored_cnt, count(DISTINCT distinct_id) AS actual_cnt,
       CASE WHEN stored.dl_updated_at IS NULL THEN 'missing'
            WHEN actual_cnt = 0 THEN 'orphan'
            WHEN actual_cnt = cnt THEN 'ok'
            ELSE 'wrong' END AS status,
       count(distinct_id) FILTER (events.dl_updated_at > coalesce(stored.dl_updated_at, '-infinity')) AS pending_rows
FROM {{events_by_grain}} AS events FULL JOIN {{stored_counts}} AS stored USING (grain, period)
GROUP BY grain, period, cnt, stored.dl_updated_at
