WITH days AS (
    SELECT distinct_id, event_date - (row_number() OVER history)::INT AS island,
           event_date - lag(event_date) OVER history - 1 AS absence
    FROM (SELECT DISTINCT distinct_id, event_date FROM {{events}})
    WINDOW history AS (PARTITION BY distinct_id ORDER BY event_date)
), streaks AS (
    SELECT distinct_id, sum(length)::INT AS active_days, max(length)::INT AS longest_streak,
           coalesce(max(absence), 0)::INT AS longest_absence
    FROM (SELECT distinct_id, island, count(*) AS length, max(absence) AS absence FROM days GROUP BY ALL)
    GROUP BY distinct_id
), activities AS (
    SELECT distinct_id, event, count(*) AS n, min(event_time) AS earliest, max(event_time) AS latest
    FROM event_data GROUP BY ALL
)
SELECT distinct_id, min(earliest) AS first_time, max(latest) AS last_time, sum(n)::BIGINT AS events,
       active_days, longest_streak, longest_absence, first(event ORDER BY event IS NULL, n DESC, event) AS top_event
FROM activities JOIN streaks USING (distinct_id)
GROUP BY ALL
