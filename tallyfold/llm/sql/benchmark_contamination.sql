WITH document_words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), item_words AS (
    SELECT item_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words, least(len(words), 10) AS width
    FROM benchmark WHERE len(words) > 0
), item_windows AS (
    SELECT DISTINCT item_id, array_to_string(words[start:start + width - 1], ' ') AS passage
    FROM (SELECT *, unnest(range(1, len(words) - width + 2)) AS start FROM item_words)
), document_windows AS (
    SELECT doc_id, start, width, array_to_string(words[start:start + width - 1], ' ') AS passage
    FROM (
        SELECT *, unnest(range(1, len(words) - width + 2)) AS start
        FROM (SELECT *, unnest((SELECT list(DISTINCT width) FROM item_words)) AS width FROM document_words)
    )
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item_id::VARCHAR)) AS items
    FROM (
        SELECT doc_id, item_id, unnest(range(start, start + width)) AS word
        FROM document_windows JOIN item_windows USING (passage)
    )
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    hits.n_hit IS NOT NULL AS contaminated
FROM document_words LEFT JOIN hits USING (doc_id)
