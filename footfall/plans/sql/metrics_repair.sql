WITH stored AS {{stored_metrics}}, faults AS (
    SELECT * FROM {{metrics_full_rebuild}} AS recounted
    ANTI JOIN stored USING (grain, period, cnt)
    WHERE recounted.dl_updated_at >= (SELECT max(dl_updated_at) FROM stored WHERE grain = recounted.grain)
)
SELECT * FROM faults
UNION ALL
SELECT * FROM stored ANTI JOIN faults USING (grain, period)
