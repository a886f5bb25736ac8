WITH counted AS {{country_dau}}, days AS (
    SELECT DISTINCT country_code, event_date + unnest([0, 7, 14, 21, 28]) AS event_date FROM counted
), compared AS (
    SELECT days.country_code, days.event_date, max(coalesce(counted.dau, 0)) FILTER (back = 0) AS dau,
           median(coalesce(counted.dau, 0)) FILTER (back > 0) AS baseline
    FROM (SELECT *, unnest([0, 7, 14, 21, 28]) AS back FROM days) AS days
    LEFT JOIN counted ON counted.country_code = days.country_code AND counted.event_date = days.event_date - back
    GROUP BY ALL
)
SELECT *, CASE WHEN baseline < 5 THEN 'no_baseline' WHEN dau >= 1.5 * baseline THEN 'spike'
               WHEN dau <= 0.5 * baseline THEN 'dip' ELSE 'normal' END AS flag
FROM compared
WHERE (dau > 0 OR baseline > 0) AND event_date < (SELECT max(dl_updated_at)::DATE FROM event_data)
