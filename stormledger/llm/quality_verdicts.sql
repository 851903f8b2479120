WITH texts AS (
    SELECT row_number() OVER () AS row, doc_id, coalesce(text, '') AS text FROM documents
),
split AS MATERIALIZED (
    SELECT *,
           regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(text, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM texts
),
phrases AS (
    SELECT row, place, word || ' ' || lead(word) OVER along || ' ' || lead(word, 2) OVER along AS phrase
    FROM (SELECT row, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split)
    WINDOW along AS (PARTITION BY row ORDER BY place)
),
repeats AS (
    SELECT row, count(DISTINCT place + step) AS n_repeat_words
    FROM (FROM phrases WHERE phrase IS NOT NULL QUALIFY count(*) OVER (PARTITION BY row, phrase) > 1), range(3) t(step)
    GROUP BY row
),
ledger AS (
    SELECT doc_id,
           len(words) AS n_words,
           length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           length(regexp_replace(text, '[^#*$%&|<>]+', '', 'g')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(n_repeat_words, 0) AS n_repeat_words,
           len(lines) AS n_lines,
           length(regexp_replace(text, '[^\pL\pM]+', '', 'g')) AS n_letters,
           length(regexp_replace(text, '\P{Lu}+', '', 'g')) AS n_capitals
    FROM split LEFT JOIN repeats USING (row)
),
judged AS (
    SELECT *,
           (n_words < 50)::BIGINT
           + 2 * (100 * n_repeat_words > 50 * n_words)::BIGINT
           + 4 * (100 * n_dup_lines > 50 * n_lines)::BIGINT
           + 8 * (100 * n_symbols > 10 * n_words)::BIGINT
           + 16 * (word_chars < 2 * n_words)::BIGINT
           + 32 * (word_chars > 12 * n_words)::BIGINT
           + 64 * (100 * n_letters < 50 * word_chars)::BIGINT
           + 128 * (100 * n_capitals > 60 * n_letters)::BIGINT AS failed_rules
    FROM ledger
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
       failed_rules = 0 AS kept, failed_rules, 2 AS policy_version
FROM judged
