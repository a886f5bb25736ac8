-- An event keeps its user online until the user's next event, but for 30 minutes at most.
WITH changes AS (
    SELECT event_time AS moment, 1 AS change FROM event_data
    UNION ALL
    SELECT least(event_time + INTERVAL 30 MINUTE, lead(event_time) OVER history), -1
    FROM event_data WINDOW history AS (PARTITION BY distinct_id ORDER BY event_time)
    UNION ALL
    SELECT DISTINCT date_trunc('day', event_time), 0 FROM event_data
), online AS (
    SELECT moment, (sum(sum(change)) OVER (ORDER BY moment))::BIGINT AS users FROM changes GROUP BY moment
)
SELECT moment::DATE AS event_date, max(users) AS peak_users, first(moment ORDER BY users DESC, moment) AS peak_time
FROM online
WHERE moment::DATE IN (SELECT event_time::DATE FROM event_data)
GROUP BY ALL
