WITH hirers AS (
    SELECT a.target_id AS area_id, type, e.target_id AS employer_id,
           count(DISTINCT vacancy_id) AS vacancies
    FROM sat_vacancy JOIN link_vacancy a USING (vacancy_id) JOIN link_vacancy e USING (vacancy_id)
    WHERE type IS NOT NULL AND a.kind = 'area' AND e.kind = 'employer'
    GROUP BY ALL
), shares AS (
    SELECT *, vacancies / sum(vacancies) OVER (PARTITION BY area_id, type) AS share FROM hirers
)
SELECT area_id, area_name, type,
       row_number() OVER (PARTITION BY area_id, type ORDER BY vacancies DESC, employer_id)::INTEGER
           AS place,
       employer_id, employer_name, vacancies, share,
       sum(share * share) OVER (PARTITION BY area_id, type) AS concentration
FROM shares LEFT JOIN sat_area USING (area_id) LEFT JOIN sat_employer USING (employer_id)
QUALIFY place <= 5
