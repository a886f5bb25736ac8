-- The event table with its dates.
SELECT *,
       event_time::DATE AS event_date,
       date_trunc('month', event_time)::DATE AS event_month,
       dl_updated_at::DATE AS load_date
FROM event_data
