WITH counted AS (
    SELECT grain, period, count(DISTINCT distinct_id) AS cnt, (max(pull_time)::DATE + 1)::TIMESTAMP AS dl_updated_at
    FROM {{raw_records_by_grain}}
    WHERE distinct_id IS NOT NULL AND pull_time::DATE BETWEEN DATE '2022-10-01' AND DATE '2022-11-30'
    GROUP BY grain, period
), sentinels AS (
    SELECT unnest(['day', 'month']) AS grain, DATE '2022-01-01' AS period, 0, TIMESTAMP '2022-01-01'
)
SELECT * FROM counted
UNION ALL
SELECT * FROM sentinels ANTI JOIN counted USING (grain, period)
