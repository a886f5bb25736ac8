WITH periods AS (
    SELECT grain, period, count(*) FILTER (is_erased) AS erased, count(*) FILTER (NOT is_erased) AS remaining,
           count(DISTINCT distinct_id) FILTER (NOT is_erased) AS users
    FROM (
        SELECT *, EXISTS (FROM staged_events WHERE event = 'profile_edit' AND distinct_id = e.distinct_id) AS is_erased
        FROM {{events_by_grain}} AS e
    )
    GROUP BY ALL
)
SELECT grain, period, coalesce(erased, 0) AS erased_events, coalesce(remaining, 0) AS events,
       if(erased > 0, nullif(users, 0), cnt) AS cnt,
       if(erased > 0, if(users > 0, TIMESTAMP '2022-12-01', NULL), dl_updated_at) AS dl_updated_at
FROM periods FULL JOIN {{stored_metrics}} USING (grain, period)
