-- Both stored metric tables without their sentinels.
SELECT * FROM {{stored_metrics}}
WHERE period <> DATE '2022-01-01' OR cnt IS DISTINCT FROM 0
