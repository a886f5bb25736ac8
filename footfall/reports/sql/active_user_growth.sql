WITH counted AS (
    SELECT grain, period, count(DISTINCT distinct_id) AS cnt, count(DISTINCT distinct_id) FILTER (is_first) AS new_users
    FROM (SELECT *, event_time = min(event_time) OVER (PARTITION BY distinct_id) AS is_first FROM {{events_by_grain}})
    GROUP BY ALL
)
SELECT this.grain, this.period, this.cnt, coalesce(before.cnt, 0) AS previous_cnt, this.cnt - previous_cnt AS change,
       change / before.cnt AS growth_rate, this.new_users,
       (sum(this.new_users) OVER (PARTITION BY this.grain ORDER BY this.period))::BIGINT AS total_users
FROM counted AS this
LEFT JOIN counted AS before ON before.grain = this.grain AND before.period = date_trunc(this.grain, this.period - 1)
