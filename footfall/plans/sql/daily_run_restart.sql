WITH metrics AS {{daily_catchup}}, days AS (
    SELECT event_time::DATE AS event_date, count(*) AS events, max(dl_updated_at) AS newest_stamp
    FROM {{stream_event_upsert}} GROUP BY ALL
)
SELECT days.*, daily.cnt AS dau, monthly.cnt AS mau
FROM days
LEFT JOIN metrics AS daily ON daily.grain = 'day' AND daily.period = event_date
LEFT JOIN metrics AS monthly ON monthly.grain = 'month' AND monthly.period = date_trunc('month', event_date)::DATE
