WITH fetches AS (
    SELECT *, max(declared) OVER (PARTITION BY run_at, search_id) AS declared_pages,
           greatest(1, least(coalesce(declared_pages, 1), 25))::INTEGER AS expected_pages
    FROM (${page_envelopes})
), missing AS (
    SELECT run_at, search_id, list(page_no::INTEGER ORDER BY page_no) AS pages
    FROM (
        SELECT run_at, search_id, unnest(range(expected_pages)) AS page_no FROM fetches
        EXCEPT
        SELECT run_at, search_id, page_no FROM fetches WHERE declared IS NOT NULL
    )
    GROUP BY ALL
)
SELECT run_at, search_id, count(*) AS fetches, count(*) - count(declared) AS unreadable,
       declared_pages, expected_pages, coalesce(missing.pages, []) AS missing_pages,
       count(declared) FILTER (page_no >= expected_pages) AS surplus,
       coalesce(declared_pages > 25, false) AS capped
FROM fetches LEFT JOIN missing USING (run_at, search_id)
GROUP BY ALL
