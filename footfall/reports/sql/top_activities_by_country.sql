SELECT event_month, country_code,
       (row_number() OVER (PARTITION BY event_month, country_code ORDER BY users DESC, events DESC, event))::INT
           AS rank,
       event, users, events, users / audience AS reach
FROM (
    SELECT event_month, geoip_country_code AS country_code, event, audience,
           count(DISTINCT distinct_id) AS users, count(*) AS events
    FROM (
        SELECT *, count(DISTINCT distinct_id) OVER (PARTITION BY event_month, geoip_country_code) AS audience
        FROM {{events}} WHERE event IS NOT NULL
    )
    GROUP BY ALL
)
QUALIFY rank <= 3
