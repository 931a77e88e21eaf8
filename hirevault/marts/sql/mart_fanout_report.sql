SELECT vacancy_id, type,
       count(s.id) FILTER (l.kind = 'area') AS area_links,
       count(s.id) FILTER (l.kind = 'employer') AS employer_links,
       count(s.id) FILTER (l.kind = 'experience') AS experience_links,
       count(*) FILTER (l.kind = 'salary') AS salary_links,
       count(s.id) FILTER (l.kind = 'salary') AS pays,
       area_links * experience_links * greatest(1, salary_links) * greatest(1, pays)
           AS region_cases,
       employer_links * experience_links * greatest(1, salary_links) * greatest(1, pays)
           AS employer_cases
FROM sat_vacancy
JOIN link_vacancy l USING (vacancy_id)
LEFT JOIN (${all_satellites}) s ON s.kind = l.kind AND s.id = l.target_id
GROUP BY vacancy_id, type
HAVING region_cases > 1 OR employer_cases > 1
