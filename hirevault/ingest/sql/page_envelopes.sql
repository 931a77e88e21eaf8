-- Every fetch with its body if that is one JSON object, and its page count if that is an integer.
SELECT *, CASE WHEN json_type(doc, '$.pages') IN ('BIGINT', 'UBIGINT')
               THEN TRY_CAST(doc ->> '$.pages' AS BIGINT) END AS declared
FROM (
    SELECT *, CASE WHEN json_type(TRY_CAST(body AS JSON)) = 'OBJECT'
                   THEN TRY_CAST(body AS JSON) END AS doc
    FROM search_pages
)
