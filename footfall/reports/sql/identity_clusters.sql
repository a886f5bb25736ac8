WITH RECURSIVE pairs AS (
    SELECT DISTINCT nullif(raw_id, '') AS one, nullif(previous_id, '') AS other FROM {{raw_records}}
), links AS (
    SELECT one, other FROM pairs UNION SELECT other, one FROM pairs
), reached (raw_id, origin) AS (
    SELECT one, one FROM links WHERE one IS NOT NULL
    UNION
    SELECT other, origin FROM reached JOIN links ON one = raw_id WHERE origin < other
)
SELECT *, count(*) OVER (PARTITION BY cluster_id) AS cluster_size
FROM (SELECT raw_id, min(origin) AS cluster_id FROM reached GROUP BY raw_id)
