SELECT lag(pull_time) OVER (ORDER BY pull_time) AS gap_start, pull_time AS gap_end,
       date_diff('second', gap_start, gap_end) AS gap_seconds, backlog_bytes
FROM (
    SELECT pull_time, sum(strlen(content))::BIGINT AS backlog_bytes
    FROM {{timed_files}} WHERE pull_time IS NOT NULL GROUP BY pull_time
)
QUALIFY gap_seconds > 60
