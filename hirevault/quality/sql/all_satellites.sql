-- The five satellites' keys stacked.
SELECT 'vacancy' AS kind, vacancy_id AS id, record_source, load_date FROM sat_vacancy
UNION ALL SELECT 'employer', employer_id, record_source, load_date FROM sat_employer
UNION ALL SELECT 'experience', experience_id, record_source, load_date FROM sat_experience
UNION ALL SELECT 'area', area_id, record_source, load_date FROM sat_area
UNION ALL SELECT 'salary', salary_id, record_source, load_date FROM sat_salary
