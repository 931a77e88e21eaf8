-- The five hubs stacked.
SELECT 'vacancy' AS kind, vacancy_id AS id, record_source, load_date, external_id FROM hub_vacancy
UNION ALL SELECT 'employer', employer_id, record_source, load_date, external_id FROM hub_employer
UNION ALL SELECT kind, hub_id, record_source, load_date, external_id FROM hub_lookup
WHERE kind IN ('experience', 'area', 'salary')
