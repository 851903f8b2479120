WITH split AS MATERIALIZED (
    SELECT row_number() OVER () AS row, doc_id, coalesce(doc_id, 9223372036854775807) AS rank,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
windows AS (
    SELECT row, rank, unnest(words) AS word, generate_subscripts(words, 1) AS place,
           unnest(list_transform(range(1, len(words) - 48), lambda i: md5(array_to_string(words[i:i + 49], ' ')))) AS digest
    FROM split
),
starts AS (
    SELECT *, digest IS NOT NULL AND rank > min(rank) OVER (PARTITION BY digest) AS is_repeat FROM windows
),
marked AS (
    SELECT *, bool_or(is_repeat) OVER (PARTITION BY row ORDER BY place ROWS 49 PRECEDING) AS is_removed FROM starts
)
SELECT doc_id,
       count(word) AS n_words,
       count(word) FILTER (is_removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT is_removed), '')) AS kept_sha256
FROM split LEFT JOIN marked USING (row)
GROUP BY row, doc_id
