WITH incoming AS (
    SELECT * EXCLUDE (batch_date, copies), (batch_date + 1)::TIMESTAMP AS dl_updated_at
    FROM {{staged_dedup}}
    QUALIFY batch_date = max(batch_date) OVER (PARTITION BY distinct_id, event_time)
)
SELECT * FROM incoming
UNION ALL BY NAME
SELECT * FROM event_data ANTI JOIN incoming USING (distinct_id, event_time)
