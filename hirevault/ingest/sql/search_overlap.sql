SELECT run_at, searches, count(*) AS vacancies, sum(hits)::BIGINT AS hits
FROM (
    SELECT run_at, list_sort(list(DISTINCT search_text)) AS searches, count(*) AS hits
    FROM (${page_items})
    WHERE reason IS NULL
    GROUP BY run_at, TRY_CAST(item ->> '$.id' AS BIGINT)
)
GROUP BY ALL
