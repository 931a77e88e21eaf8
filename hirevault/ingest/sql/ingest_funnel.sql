WITH delivered AS (
    SELECT run_at, count(*) AS items, count(reason) AS rejected FROM (${page_items}) GROUP BY ALL
), staged AS (
    SELECT run_at, count(*) AS versions,
           count(*) FILTER (published_at > run_at - INTERVAL 1 DAY) AS fresh
    FROM (${stage_from_pages})
    GROUP BY ALL
)
SELECT run_at, items, rejected, items - rejected - ifnull(versions, 0) AS repeated,
       ifnull(versions - fresh, 0) AS outside_window, ifnull(fresh, 0) AS loadable
FROM delivered LEFT JOIN staged USING (run_at)
