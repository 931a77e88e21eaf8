WITH open_links AS (FROM link_vacancy WHERE date_to IS NULL),
live_vacancies AS (FROM sat_vacancy WHERE deleted_at IS NULL)
FROM (
    WITH link_vacancy AS (FROM open_links), sat_vacancy AS (FROM live_vacancies)
    FROM (${mart_by_type})
)
ORDER BY id
