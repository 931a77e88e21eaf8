-- The target of each vacancy's newest link of every kind.
SELECT vacancy_id,
       max(target_id) FILTER (kind = 'employer') AS employer_id,
       max(target_id) FILTER (kind = 'experience') AS experience_id,
       max(target_id) FILTER (kind = 'area') AS area_id,
       max(target_id) FILTER (kind = 'salary') AS salary_id
FROM (
    FROM link_vacancy
    QUALIFY row_number() OVER (
        PARTITION BY vacancy_id, kind ORDER BY date_from DESC, link_id DESC
    ) = 1
)
GROUP BY vacancy_id
