SELECT area_id, area_name, type, salary_currency AS currency, count(*) AS vacancies,
       count(*) FILTER (is_open) AS open_vacancies, count(amount) AS paid,
       avg(amount)::DOUBLE AS avg_amount, min(amount)::DOUBLE AS min_amount,
       max(amount)::DOUBLE AS max_amount
FROM sat_vacancy v
JOIN (${newest_targets}) USING (vacancy_id)
JOIN sat_area USING (area_id)
LEFT JOIN (${stated_salaries}) USING (salary_id)
WHERE type IS NOT NULL AND v.deleted_at IS NULL
GROUP BY ALL
