WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (
        SELECT false, doc_id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark
    ) t(is_item, id, text)
), windows AS (
    SELECT id AS item_id, least(len(words), 13) AS width, array_to_string(words[start:start + 12], ' ') AS passage
    FROM (SELECT *, unnest(range(1, greatest(len(words) - 12, 1) + 1)) AS start FROM texts WHERE is_item)
    WHERE len(words) > 0
), passages AS (
    SELECT id, width, start, array_to_string(words[start:start + width - 1], ' ') AS passage
    FROM (
        SELECT *, unnest(range(1, len(words) - width + 2)) AS start
        FROM texts JOIN (SELECT DISTINCT width FROM windows) ON width <= len(words) WHERE NOT is_item
    )
), hits AS (
    SELECT id, count(DISTINCT word) AS n_hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS items
    FROM (SELECT *, unnest(range(start, start + width)) AS word FROM passages JOIN windows USING (width, passage))
    GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN hits USING (id) WHERE NOT is_item
