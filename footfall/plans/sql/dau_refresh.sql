SELECT period AS event_date, cnt, dl_updated_at FROM {{refreshed_metrics}} WHERE grain = 'day'
