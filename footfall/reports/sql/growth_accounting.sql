SELECT week_start, count(cohort_week) AS active_users,
       count(*) FILTER (cohort_week = week_start) AS new_users,
       count(cohort_week) FILTER (was_active) AS retained_users,
       count(*) FILTER (cohort_week < week_start AND was_active IS NULL) AS returning_users,
       count(*) FILTER (cohort_week IS NULL) AS lapsed_users
FROM {{user_weeks}}
FULL JOIN (SELECT distinct_id, week_start + 7 AS week_start, true AS was_active FROM {{user_weeks}})
USING (distinct_id, week_start)
GROUP BY week_start
