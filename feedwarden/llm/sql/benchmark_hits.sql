WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL
    SELECT false, doc_id, text FROM documents
),
split AS (
    SELECT
        is_item,
        id,
        regexp_extract_all(
            translate(
                coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
            ),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
        ) AS words
    FROM texts
),
widths AS (
    SELECT DISTINCT least(len(words), 13) AS width FROM split WHERE is_item AND len(words) > 0
),
windows AS (
    SELECT
        is_item,
        id,
        width,
        unnest(range(1, len(words) - width + 2)) AS place,
        unnest([
            array_to_string(words[n:n + width - 1], ' ') FOR n IN range(1, len(words) - width + 2)
        ]) AS passage
    FROM split, widths
),
hits AS (
    SELECT doc.id, item.id AS item_id, unnest(range(doc.place, doc.place + doc.width)) AS word_no
    FROM windows doc JOIN windows item USING (passage)
    WHERE item.is_item AND NOT doc.is_item
),
totals AS (
    SELECT id, count(DISTINCT word_no) AS hit, list_sort(list(DISTINCT item_id::VARCHAR)) AS items
    FROM hits
    GROUP BY id
)
SELECT
    id AS doc_id,
    len(words) AS n_words,
    coalesce(hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM split LEFT JOIN totals USING (id)
WHERE NOT is_item
