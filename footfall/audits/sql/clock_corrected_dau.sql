WITH marked AS (
    SELECT *, coalesce(delay NOT BETWEEN -86400 AND 180 * 86400, false) AS is_wrong FROM {{event_delays}}
), recorded AS (
    SELECT event_date, count(DISTINCT distinct_id) AS users, count(*) FILTER (is_wrong) AS moved
    FROM marked GROUP BY 1
), corrected AS (
    SELECT CASE WHEN is_wrong THEN try_strptime(left(file, 8), '%Y%m%d')::DATE ELSE event_date END AS event_date,
           count(DISTINCT distinct_id) AS users, count(*) FILTER (is_wrong) AS moved
    FROM marked GROUP BY 1
)
SELECT event_date, coalesce(recorded.users, 0) AS dau, coalesce(corrected.users, 0) AS corrected_dau,
       coalesce(recorded.moved, 0) AS moved_out, coalesce(corrected.moved, 0) AS moved_in
FROM recorded FULL JOIN corrected USING (event_date)
