SELECT period AS event_month, cnt, dl_updated_at FROM {{refreshed_metrics}} WHERE grain = 'month'
