WITH deliveries AS (
    SELECT 1 AS run_number, path, content FROM pull_files
    UNION ALL
    SELECT if(arrived_at < TIMESTAMP '2022-12-02', 2, 3), path, arg_max(content, arrived_at)
    FROM late_files GROUP BY ALL
), accepted AS (
    FROM (
        (WITH pull_files AS (FROM deliveries WHERE run_number = 1)
         SELECT 1 AS run_number, * FROM {{raw_records_by_grain}})
        UNION ALL
        (WITH pull_files AS (FROM deliveries WHERE run_number = 2) SELECT 2, * FROM {{raw_records_by_grain}})
        UNION ALL
        (WITH pull_files AS (FROM deliveries WHERE run_number = 3) SELECT 3, * FROM {{raw_records_by_grain}})
    )
    WHERE distinct_id IS NOT NULL
)
SELECT touched.run_number, grain, period,
       count(DISTINCT (distinct_id, event_time)) AS events,
       count(DISTINCT distinct_id) AS cnt,
       count(DISTINCT distinct_id) FILTER (accepted.run_number < touched.run_number) AS previous_cnt
FROM (SELECT DISTINCT run_number, grain, period FROM accepted) AS touched JOIN accepted USING (grain, period)
WHERE accepted.run_number <= touched.run_number
GROUP BY ALL
