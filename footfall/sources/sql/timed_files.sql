-- The raw files with their pull time, which is null for a path of another form.
SELECT *, try_strptime(regexp_extract(path, '^\d{4}-\d\d-\d\d/(\d{8}-\d{6})\.json$', 1), '%Y%m%d-%H%M%S') AS pull_time
FROM pull_files
