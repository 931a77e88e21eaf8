WITH caught AS (SELECT id FROM stage_history WHERE published_at > run_at - INTERVAL 1 DAY)
SELECT run_at, count(*) AS staged,
       count(*) FILTER (published_at > run_at - INTERVAL 1 DAY) AS in_daily,
       count(*) FILTER (published_at > run_at - INTERVAL 30 DAY) AS in_full,
       count(*) FILTER (published_at <= run_at - INTERVAL 30 DAY) AS too_old,
       count(*) FILTER (published_at IS NULL) AS undated,
       count(*) FILTER (published_at > run_at) AS future,
       count(DISTINCT id) FILTER (id NOT IN (FROM caught)) AS lost_vacancies
FROM stage_history
GROUP BY run_at
