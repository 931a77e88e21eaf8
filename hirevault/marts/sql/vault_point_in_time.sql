WITH moments AS (
    SELECT unnest(['2025-02-15', '2025-03-01', '2025-03-15', '2025-03-31'])::TIMESTAMP AS as_of
), valid AS (
    FROM link_vacancy JOIN moments ON date_from <= as_of AND ifnull(date_to > as_of, true)
    QUALIFY row_number() OVER (
        PARTITION BY as_of, vacancy_id, kind ORDER BY date_from DESC, link_id DESC
    ) = 1
)
SELECT as_of, vacancy_id, external_id,
       max(target_id) FILTER (kind = 'employer') AS employer_id,
       max(target_id) FILTER (kind = 'experience') AS experience_id,
       max(target_id) FILTER (kind = 'area') AS area_id,
       max(target_id) FILTER (kind = 'salary') AS salary_id
FROM hub_vacancy JOIN moments ON load_date <= as_of LEFT JOIN valid USING (as_of, vacancy_id)
GROUP BY ALL
