SELECT path, status, CASE WHEN status = 'ok' THEN len(members) ELSE 0 END AS records, strlen(content) AS content_bytes
FROM {{classified_files}}
