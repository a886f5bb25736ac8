SELECT cohort_week, ((week_start - cohort_week) // 7)::INT AS week_number, count(*) AS active_users, cohort_size,
       active_users / cohort_size AS retention
FROM {{user_weeks}}
JOIN (SELECT cohort_week, count(DISTINCT distinct_id) AS cohort_size FROM {{user_weeks}} GROUP BY ALL)
USING (cohort_week)
GROUP BY cohort_week, week_number, cohort_size
