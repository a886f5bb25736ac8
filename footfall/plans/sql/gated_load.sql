WITH merged AS (
    FROM {{merged_events}}
), recounted AS (
    SELECT grain, period, count(DISTINCT distinct_id) AS cnt, bool_or(load_date = DATE '2022-12-01') AS is_touched
    FROM (WITH event_data AS (FROM merged) FROM {{events_by_grain}})
    GROUP BY ALL
), upserted AS (
    SELECT grain, period, cnt FROM recounted
    WHERE is_touched
      AND grain IN (SELECT grain FROM {{stored_metrics}} GROUP BY 1 HAVING max(dl_updated_at) <= TIMESTAMP '2022-12-01')
), refreshed AS (
    FROM upserted UNION ALL SELECT grain, period, cnt FROM {{stored_metrics}} ANTI JOIN upserted USING (grain, period)
), attempts AS (
    SELECT attempt,
           CASE WHEN attempt = 1 AND EXISTS (FROM staged_events WHERE distinct_id IS NULL OR event_time IS NULL)
                THEN 'keys'
                WHEN NOT EXISTS (FROM merged WHERE dl_updated_at >= TIMESTAMP '2022-11-30')
                THEN 'freshness'
                WHEN attempt < 3 AND EXISTS (FROM refreshed WHERE cnt < 1 AND (period, cnt) <> (DATE '2022-01-01', 0))
                THEN 'counts' END AS failed_check
    FROM (VALUES (1), (2), (3)) AS numbers (attempt)
), afterwards AS (
    SELECT attempt, grain, cnt FROM attempts JOIN {{stored_metrics}} ON failed_check IS NOT NULL
    UNION ALL
    SELECT attempt, grain, cnt FROM attempts JOIN refreshed ON failed_check IS NULL AND attempt < 3
    UNION ALL
    SELECT attempt, grain, cnt FROM attempts JOIN recounted ON failed_check IS NULL AND attempt = 3
)
SELECT attempt, failed_check,
       if(failed_check = 'keys', (SELECT count(*) FROM event_data), (SELECT count(*) FROM merged)) AS event_rows,
       coalesce(sum(cnt) FILTER (grain = 'day'), 0)::BIGINT AS dau_sum,
       coalesce(sum(cnt) FILTER (grain = 'month'), 0)::BIGINT AS mau_sum
FROM attempts LEFT JOIN afterwards USING (attempt)
GROUP BY attempt, failed_check
