WITH texts AS (
    SELECT 'document' AS kind, doc_id AS id, text FROM documents
    UNION ALL
    SELECT 'item', item_id, text FROM benchmark
), split AS (
    SELECT kind, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), passages AS (
    SELECT id AS item_id, least(len(words), 10) AS size, unnest(list_transform(
        range(1, greatest(len(words) - 9, 1) + 1),
        lambda i: array_to_string(words[i:i + 9], ' '))) AS passage
    FROM split WHERE kind = 'item' AND len(words) > 0
), spans AS (
    SELECT doc_id, first_word, string_agg(word, ' ') OVER (
        PARTITION BY doc_id, size ORDER BY first_word
        ROWS BETWEEN CURRENT ROW AND size - 1 FOLLOWING) AS passage
    FROM (SELECT id AS doc_id, unnest(words) AS word, unnest(range(len(words))) AS first_word
          FROM split WHERE kind = 'document'),
         (SELECT DISTINCT size FROM passages)
), hits AS (
    SELECT doc_id, count(DISTINCT word_no) AS n_hit, count(DISTINCT item_id) AS n_items,
           array_to_string(list_sort(list_distinct(list(item_id::VARCHAR))), ',') AS items
    FROM (SELECT doc_id, item_id, unnest(range(first_word, first_word + size)) AS word_no
          FROM spans JOIN passages USING (passage))
    GROUP BY doc_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
       hits.doc_id IS NOT NULL AS contaminated
FROM split LEFT JOIN hits ON id = hits.doc_id
WHERE kind = 'document'
