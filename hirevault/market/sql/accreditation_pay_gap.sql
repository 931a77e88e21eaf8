WITH sides AS (
    SELECT vacancy_id, bool_or(is_accredited_it_employer IS TRUE) AS accredited
    FROM link_vacancy JOIN sat_employer ON kind = 'employer' AND employer_id = target_id
    GROUP BY vacancy_id
)
SELECT type, grade, salary_currency,
       count(*) FILTER (accredited) AS accredited_offers,
       count(*) FILTER (NOT accredited) AS other_offers,
       (avg(amount) FILTER (accredited))::DOUBLE AS accredited_avg,
       (avg(amount) FILTER (NOT accredited))::DOUBLE AS other_avg,
       accredited_avg / other_avg AS pay_ratio
FROM (${stated_offers}) JOIN sides USING (vacancy_id)
GROUP BY type, grade, salary_currency
