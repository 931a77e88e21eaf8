WITH weeks AS (
    SELECT type, grade, date_trunc('week', published_at)::DATE AS week_start, count(*) AS vacancies
    FROM sat_vacancy
    WHERE published_at IS NOT NULL
    GROUP BY ALL
), shares AS (
    SELECT *, vacancies / sum(vacancies) OVER (PARTITION BY week_start) AS share FROM weeks
)
SELECT a.*,
       ifnull(max(b.vacancies) FILTER (b.week_start = a.week_start - 7), 0) AS previous_vacancies,
       a.vacancies / nullif(previous_vacancies, 0) AS growth, sum(b.vacancies) / 4 AS avg_4_weeks
FROM shares a
JOIN weeks b ON a.type IS NOT DISTINCT FROM b.type AND a.grade IS NOT DISTINCT FROM b.grade
    AND b.week_start BETWEEN a.week_start - 21 AND a.week_start
GROUP BY a.type, a.grade, a.week_start, a.vacancies, a.share
