-- One row per key of every raw record, and one with a null key for a record without keys.
SELECT record.path, pull_time, position, member.id AS place, member.key AS raw_key, member.type, member.value
FROM (
    SELECT path, pull_time, unnest(members) AS object, generate_subscripts(members, 1)::INT AS position
    FROM {{classified_files}} WHERE status = 'ok'
) AS record
LEFT JOIN json_each(object) AS member ON true
