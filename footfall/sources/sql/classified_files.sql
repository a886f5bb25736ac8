-- The raw files with their status and the members of their JSON.
SELECT *,
       CASE WHEN pull_time IS NULL THEN 'ignored'
            WHEN members IS NULL THEN 'invalid_json'
            WHEN len([m FOR m IN members IF m IS NULL OR json_type(m) <> 'OBJECT']) > 0 THEN 'wrong_shape'
            ELSE 'ok' END AS status
FROM (
    SELECT *,
           CASE WHEN NOT json_valid(content) THEN NULL
                WHEN json_type(content) = 'ARRAY' THEN json_extract(content, '$[*]')
                ELSE [content::JSON] END AS members
    FROM {{timed_files}}
)
