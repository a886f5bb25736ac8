SELECT grain, period, count(DISTINCT raw_id) AS raw_users, count(DISTINCT cluster_id) AS stitched_users
FROM {{raw_records_by_grain}} JOIN {{identity_clusters}} USING (raw_id)
GROUP BY ALL
