WITH split AS MATERIALIZED (
    SELECT row_number() OVER () AS row, * EXCLUDE (text),
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (
        SELECT doc_id, NULL AS item_id, text FROM documents
        UNION ALL
        SELECT NULL, coalesce(item_id::VARCHAR, ''), text FROM benchmark
    )
),
places AS (
    SELECT row, item_id, n_words, place,
           list(word) OVER (PARTITION BY row ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
    FROM (
        SELECT row, item_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place
        FROM split
    )
),
windows AS (
    SELECT DISTINCT item_id, ahead, len(ahead) AS size
    FROM places
    WHERE item_id IS NOT NULL AND len(ahead) = least(n_words, 10)
),
hits AS (
    SELECT row, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item_id)) AS items
    FROM (
        SELECT row, windows.item_id, unnest(range(place, place + size)) AS place
        FROM (
            SELECT row, place, size, ahead[1:size] AS ahead
            FROM places, (SELECT DISTINCT size FROM windows)
            WHERE item_id IS NULL
        )
        JOIN windows USING (size, ahead)
    )
    GROUP BY row
)
SELECT doc_id,
       len(words) AS n_words,
       coalesce(n_hit, 0) AS n_hit,
       coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       items IS NOT NULL AS contaminated
FROM split LEFT JOIN hits USING (row)
WHERE item_id IS NULL
