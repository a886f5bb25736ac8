WITH lists AS (
    SELECT distinct_id, CASE WHEN json_valid(elements) THEN json_extract(elements, '$[*]') END AS members
    FROM event_data
)
SELECT member ->> 'tag_name' AS tag_name, member ->> 'text' AS element_text, count(*) AS occurrences,
       count(*) FILTER (position = 1) AS as_target, count(DISTINCT distinct_id) AS users
FROM (SELECT distinct_id, unnest(members) AS member, generate_subscripts(members, 1) AS position FROM lists)
WHERE json_type(member) = 'OBJECT'
GROUP BY ALL
