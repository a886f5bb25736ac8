WITH built AS (
    SELECT event_date, distinct_id, min(dl_updated_at) AS first_loaded_at FROM {{events}} GROUP BY ALL
)
SELECT * FROM built
UNION ALL
SELECT event_date, distinct_id, (min(batch_date) + 1)::TIMESTAMP
FROM {{keyed_staged_rows}} ANTI JOIN built USING (event_date, distinct_id)
GROUP BY event_date, distinct_id
