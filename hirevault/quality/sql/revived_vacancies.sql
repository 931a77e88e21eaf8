SELECT vacancy_id, external_id, type, published_at, deleted_at
FROM sat_vacancy LEFT JOIN hub_vacancy USING (vacancy_id)
WHERE published_at + INTERVAL 31 DAY > deleted_at
