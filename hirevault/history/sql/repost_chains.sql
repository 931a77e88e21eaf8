WITH starts AS (
    SELECT employer_id, area_id,
           trim(regexp_replace(lower(vacancy_name), '[ \t\n\r\x{A0}]+', ' ', 'g'), ' ') AS title,
           id, min(published_at) AS start
    FROM stage_history
    WHERE employer_id IS NOT NULL AND area_id IS NOT NULL AND published_at IS NOT NULL
        AND title <> ''
    GROUP BY ALL
), gaps AS (
    SELECT *, start > lag(start) OVER (
        PARTITION BY employer_id, area_id, title ORDER BY start, id
    ) + INTERVAL 720 HOUR AS breaks
    FROM starts
), chained AS (
    SELECT *, count(*) FILTER (breaks) OVER (
        PARTITION BY employer_id, area_id, title ORDER BY start, id
    ) AS chain
    FROM gaps
)
SELECT employer_id, area_id, title, first(id ORDER BY start, id) AS first_id, count(*) AS vacancies,
       min(start) AS first_start, max(start) AS last_start
FROM chained
GROUP BY employer_id, area_id, title, chain
HAVING vacancies > 1
