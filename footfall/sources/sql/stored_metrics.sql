-- Both stored metric tables as one.
SELECT 'day' AS grain, event_date AS period, cnt, dl_updated_at FROM dau_stored
UNION ALL
SELECT 'month', event_month, cnt, dl_updated_at FROM mau_stored
