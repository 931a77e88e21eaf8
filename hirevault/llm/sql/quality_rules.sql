WITH texts AS (
    SELECT doc_id, source, coalesce(text, '') AS body, count(*) OVER (PARTITION BY source) AS host_documents,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 6)) AS first_word,
           unnest([array_to_string(words[i:i + 7], ' ') FOR i IN range(1, len(words) - 6)]) AS run
    FROM texts
), repeats AS (
    SELECT doc_id, len(list_distinct(flatten(list(range(first_word, first_word + 8))))) AS repeated
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1)
    GROUP BY doc_id
), lines AS (
    SELECT *, len(regexp_extract_all(line, '[^\x20\x09-\x0D]+')) AS line_words,
           coalesce(nullif(regexp_replace(lower(line), '[^\p{L}\p{M}]', '', 'g'), ''), trim(line)) AS plain
    FROM (SELECT doc_id, source, host_documents, unnest(string_split(body, chr(10))) AS line FROM texts)
    WHERE line_words > 0
), per_document AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS duplicates, count(*) FILTER (frequent) AS removed,
           sum(line_words) FILTER (NOT frequent) AS remaining
    FROM (SELECT *, count(DISTINCT doc_id) OVER (PARTITION BY source, plain)
                    > greatest(5, 0.001 * host_documents) AS frequent
          FROM lines)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, coalesce(duplicates, 0) AS n_dup_lines,
       coalesce(repeated, 0) AS n_repeat_words, n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
       NOT base_failed AND coalesce(remaining, 0) >= greatest(10, 0.3 * n_words) AS kept,
       coalesce(removed, 0) AS removed_lines, coalesce(remaining, 0)::BIGINT AS remaining_words
FROM texts LEFT JOIN repeats USING (doc_id) LEFT JOIN per_document USING (doc_id)
