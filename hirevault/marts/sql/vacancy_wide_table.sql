SELECT vacancy_id, external_id, vacancy_name, published_at, is_open, type, grade, v.deleted_at,
       employer_name, is_accredited_it_employer, experience_name, area_name,
       salary_from, salary_to, salary_currency, is_gross
FROM sat_vacancy v
LEFT JOIN hub_vacancy USING (vacancy_id)
LEFT JOIN (${newest_targets}) USING (vacancy_id)
LEFT JOIN sat_employer USING (employer_id)
LEFT JOIN sat_experience USING (experience_id)
LEFT JOIN sat_area USING (area_id)
LEFT JOIN sat_salary USING (salary_id)
