WITH bands AS (
    SELECT vacancy_id, experience_name
    FROM link_vacancy LEFT JOIN sat_experience ON experience_id = target_id
    WHERE kind = 'experience'
)
SELECT grouping(type, grade, experience_name)::INTEGER AS total_level, type, grade, experience_name,
       count(DISTINCT vacancy_id) AS vacancies,
       count(DISTINCT vacancy_id) FILTER (amount IS NOT NULL) AS disclosed,
       disclosed / vacancies AS disclosed_share
FROM sat_vacancy
LEFT JOIN bands USING (vacancy_id)
LEFT JOIN (SELECT vacancy_id, amount FROM (${stated_offers})) USING (vacancy_id)
GROUP BY CUBE (type, grade, experience_name)
HAVING vacancies > 0
