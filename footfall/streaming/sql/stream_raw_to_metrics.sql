-- Every column but dl_updated_at, which depends on how the files are grouped into deliveries.
SELECT distinct_id, event_time, event, uuid, file,
       count(DISTINCT distinct_id) OVER (PARTITION BY event_time::DATE) AS dau,
       count(DISTINCT distinct_id) OVER (PARTITION BY date_trunc('month', event_time)) AS mau
FROM (
    FROM {{raw_records}}
    WHERE distinct_id IS NOT NULL AND event_time IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY distinct_id, event_time ORDER BY pull_time::DATE DESC, file, uuid, event
    ) = 1
)
