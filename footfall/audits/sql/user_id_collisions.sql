SELECT distinct_id, count(*) AS raw_ids, sum(n)::BIGINT AS records,
       first(raw_id ORDER BY n DESC, raw_id) AS top_raw_id, max(n) AS top_records
FROM (SELECT distinct_id, raw_id, count(*) AS n FROM {{raw_records}} WHERE distinct_id IS NOT NULL GROUP BY ALL)
GROUP BY distinct_id
HAVING raw_ids > 1
