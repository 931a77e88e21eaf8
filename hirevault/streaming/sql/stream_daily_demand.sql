SELECT published_at::DATE AS day, type,
       count(DISTINCT id) FILTER (run_at <= published_at + INTERVAL 168 HOUR) AS vacancies,
       count(*) FILTER (run_at > published_at + INTERVAL 168 HOUR) AS late_rows
FROM (${labelled_snapshots})
WHERE published_at IS NOT NULL
GROUP BY 1, 2
