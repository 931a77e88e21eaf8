WITH relabelled AS (
    SELECT vacancy_name, v.type AS stored_type, v.grade AS stored_grade,
    ${title_labels}
    FROM sat_vacancy v
), compared(label, stored, derived, title) AS (
    SELECT 'type', stored_type, type, vacancy_name FROM relabelled
    UNION ALL SELECT 'grade', stored_grade, grade, vacancy_name FROM relabelled
)
SELECT label, stored, derived, count(*) AS vacancies, min(title) AS example,
       stored IS DISTINCT FROM derived AS outdated
FROM compared
GROUP BY ALL
