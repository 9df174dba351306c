WITH texts AS (
    SELECT doc_id, NULL AS item_id, text FROM documents
    UNION ALL
    SELECT NULL, coalesce(item_id::VARCHAR, ''), text FROM benchmark
), worded AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), item_windows AS (
    SELECT item_id, least(len(words), 10) AS size,
        unnest([array_to_string(words[i + 1:i + 10], ' ') FOR i IN range(greatest(len(words) - 9, 1))]) AS phrase
    FROM worded WHERE item_id IS NOT NULL AND len(words) > 0
), document_words AS (
    SELECT doc_id, unnest(range(len(words))) AS place, unnest(words) AS word FROM worded WHERE item_id IS NULL
), document_windows AS (
    SELECT doc_id, place, unnest((SELECT list(DISTINCT size) FROM item_windows)) AS size,
        list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
    FROM document_words
), hits AS (
    SELECT doc_id, item_id, unnest(range(place, place + item_windows.size)) AS place
    FROM document_windows JOIN item_windows ON phrase = array_to_string(ahead[1:document_windows.size], ' ')
), totals AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item_id)) AS items FROM hits GROUP BY doc_id
)
SELECT
    doc_id,
    len(words) AS n_words,
    coalesce(n_hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    items IS NOT NULL AS contaminated
FROM worded LEFT JOIN totals USING (doc_id)
WHERE item_id IS NULL
