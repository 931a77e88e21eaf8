WITH tokens AS (
    SELECT vacancy_id, type, unnest(found) AS word, generate_subscripts(found, 1) AS word_no
    FROM (
        SELECT *, regexp_extract_all(lower(vacancy_name), '[\pL\p{Nd}]+') AS found
        FROM sat_vacancy
    )
), terms AS (
    SELECT vacancy_id, type, 1 AS words, word AS term FROM tokens
    UNION
    SELECT vacancy_id, type, 2,
           word || ' ' || lead(word) OVER (PARTITION BY vacancy_id ORDER BY word_no)
    FROM tokens
), counted AS (
    SELECT words, term, count(*) - count(type) AS untyped, count(type) AS typed
    FROM terms
    WHERE term IS NOT NULL
    GROUP BY words, term
)
SELECT words, row_number() OVER (PARTITION BY words ORDER BY untyped DESC, term)::INTEGER AS place,
       term, untyped, typed, untyped / (untyped + typed) AS untyped_share
FROM counted
WHERE untyped > 0
QUALIFY place <= 100
