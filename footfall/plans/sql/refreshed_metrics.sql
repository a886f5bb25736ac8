-- Both metric tables after the run of 2022-11-24 06:30.
WITH admitted AS (
    SELECT grain FROM {{stored_metrics}} GROUP BY grain HAVING max(dl_updated_at) <= TIMESTAMP '2022-11-24 06:30:00'
), recounted AS (
    SELECT grain, period, count(DISTINCT distinct_id) AS cnt, TIMESTAMP '2022-11-24 06:30:00' AS dl_updated_at
    FROM {{events_by_grain}} SEMI JOIN admitted USING (grain)
    GROUP BY grain, period
    HAVING bool_or(load_date = DATE '2022-11-24')
)
SELECT * FROM recounted
UNION ALL
SELECT * FROM {{stored_metrics}} ANTI JOIN recounted USING (grain, period)
