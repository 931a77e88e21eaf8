WITH seen AS (
    SELECT *, lag(run_no) OVER (PARTITION BY id ORDER BY run_no) AS last_seen
    FROM (
        SELECT DISTINCT id, run_at, dense_rank() OVER (ORDER BY run_at) AS run_no
        FROM stage_history
    )
), counted AS (
    SELECT run_at, count(*) AS vacancies, count(*) FILTER (last_seen IS NULL) AS new_ids,
           count(*) FILTER (last_seen = run_no - 1) AS continued,
           count(*) FILTER (last_seen < run_no - 1) AS returned
    FROM seen
    GROUP BY run_at
)
SELECT *, lag(vacancies, 1, 0) OVER (ORDER BY run_at) - continued AS dropped FROM counted
