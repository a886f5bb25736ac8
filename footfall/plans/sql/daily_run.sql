WITH loaded AS (
    SELECT distinct_id, dl_updated_at::DATE AS load_date, unnest(['day', 'month']) AS grain,
           unnest([event_time::DATE, date_trunc('month', event_time)::DATE]) AS period
    FROM {{load_day}}
), admitted AS (
    SELECT grain FROM {{stored_metrics}} GROUP BY grain HAVING max(dl_updated_at) <= TIMESTAMP '2022-11-25'
), recounted AS (
    SELECT grain, period, count(DISTINCT distinct_id) AS cnt, TIMESTAMP '2022-11-25' AS dl_updated_at
    FROM loaded SEMI JOIN admitted USING (grain)
    GROUP BY grain, period
    HAVING bool_or(load_date = DATE '2022-11-25')
)
SELECT * FROM recounted
UNION ALL
SELECT * FROM {{stored_metrics}} ANTI JOIN recounted USING (grain, period)
