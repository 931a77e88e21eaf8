-- Each distinct pair of a vacancy and a linked salary row that has an amount.
SELECT DISTINCT vacancy_id, type, grade, s.*
FROM sat_vacancy
JOIN link_vacancy USING (vacancy_id)
JOIN (${stated_salaries}) s ON kind = 'salary' AND salary_id = target_id
