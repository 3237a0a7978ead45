-- What queries.line_frequency_verdicts returns, in DuckDB's dialect.
WITH texts AS (
    SELECT doc_id, source, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), lines AS (
    SELECT *, len(regexp_extract_all(line, '[^\x20\x09-\x0D]+')) AS n_words,
           regexp_matches(line, '[\pL\pN]') AS has_content,
           trim(regexp_replace(regexp_replace(lower(line), '[^\pL\pM\pN]+', ' ', 'g'), '\pN+', '0', 'g')) AS normalised
    FROM (SELECT doc_id, source, unnest(string_split(text, chr(10))) AS line FROM texts)
), removed AS (
    SELECT doc_id, count(*) AS n_lines, sum(n_words) AS n_words
    FROM (
        SELECT * FROM lines WHERE has_content
        QUALIFY count(DISTINCT doc_id) OVER (PARTITION BY source, normalised) > 10
    )
    GROUP BY doc_id
), duplicated AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS n_lines FROM lines WHERE n_words > 0 GROUP BY doc_id
), windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 1)) AS place,
           unnest([words[i : i + 2] FOR i IN range(1, len(words) - 1)]) AS three
    FROM texts
), repeated AS (
    SELECT doc_id, count(DISTINCT covered) AS n_words
    FROM (
        SELECT doc_id, unnest([place, place + 1, place + 2]) AS covered
        FROM (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1)
    )
    GROUP BY doc_id
), counted AS (
    SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
           coalesce(duplicated.n_lines, 0) AS n_dup_lines, coalesce(repeated.n_words, 0) AS n_repeat_words,
           coalesce(removed.n_lines, 0) AS n_removed_lines, coalesce(removed.n_words, 0)::BIGINT AS n_removed_words
    FROM texts LEFT JOIN duplicated USING (doc_id) LEFT JOIN repeated USING (doc_id) LEFT JOIN removed USING (doc_id)
), judged AS (
    SELECT *, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
           n_removed_words > 0 AND n_words - n_removed_words < greatest(20, 0.3 * n_words) AS depleted
    FROM counted
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
       NOT (base_failed OR depleted) AS kept, n_removed_lines, n_removed_words, depleted
FROM judged
