WITH activities AS (
    SELECT event_date, sum(n)::BIGINT AS events, first(event ORDER BY event IS NULL, n DESC, event) AS top_event
    FROM (SELECT event_date, event, count(*) AS n FROM {{events}} GROUP BY ALL) GROUP BY event_date
), countries AS (
    SELECT event_date, first(name ORDER BY name IS NULL, n DESC, name) AS top_country
    FROM (SELECT event_date, geoip_country_name AS name, count(*) AS n FROM {{events}} GROUP BY ALL) GROUP BY event_date
), daily AS (
    SELECT period AS event_date, cnt AS dau FROM {{stored_counts}} WHERE grain = 'day'
)
SELECT event_date, dau, cnt AS mau, coalesce(events, 0) AS events, top_event, top_country
FROM activities JOIN countries USING (event_date)
FULL JOIN daily USING (event_date)
LEFT JOIN {{stored_counts}} ON grain = 'month' AND period = date_trunc('month', event_date)::DATE
