-- Mart rows from every case spelt out. The including file defines `wanted(report, label, kind,
-- type)`, the vacancy types of each report, and `pay_of(salary_id, pay)`.
WITH places AS (
    SELECT 'area' AS kind, area_id AS target_id, area_name AS place FROM sat_area
    UNION ALL SELECT 'employer', employer_id, employer_name FROM sat_employer
), bands AS (
    SELECT vacancy_id, experience_name AS band
    FROM link_vacancy JOIN sat_experience ON kind = 'experience' AND experience_id = target_id
), salary_links AS (
    SELECT vacancy_id, salary_from
    FROM link_vacancy LEFT JOIN sat_salary ON salary_id = target_id WHERE kind = 'salary'
), pays AS (
    SELECT vacancy_id, pay
    FROM link_vacancy JOIN pay_of ON kind = 'salary' AND salary_id = target_id
), cases AS (
    SELECT report, label, if(report = 'type', type, place) AS name,
           vacancy_id, is_open, salary_from, pay,
           if(name IS NOT NULL AND grade = 'Intern', pay, NULL) AS intern_pay,
           if(name IS NOT NULL AND grade = 'Junior', pay, NULL) AS junior_pay,
           if(name IS NOT NULL AND grade = 'Middle', pay, NULL) AS middle_pay,
           if(name IS NOT NULL AND grade = 'Senior', pay, NULL) AS senior_pay,
           if(name IS NOT NULL AND grade = 'Team Lead', pay, NULL) AS lead_pay,
           if(name IS NOT NULL AND band = 'Нет опыта', pay, NULL) AS no_exp_pay,
           if(name IS NOT NULL AND band = 'От 1 года до 3 лет', pay, NULL) AS low_exp_pay,
           if(name IS NOT NULL AND band = 'От 3 до 6 лет', pay, NULL) AS mid_exp_pay,
           if(name IS NOT NULL AND band = 'Более 6 лет', pay, NULL) AS high_exp_pay
    FROM wanted
    JOIN sat_vacancy USING (type)
    JOIN link_vacancy USING (kind, vacancy_id)
    JOIN places USING (kind, target_id)
    JOIN bands USING (vacancy_id)
    LEFT JOIN salary_links USING (vacancy_id)
    LEFT JOIN pays USING (vacancy_id)
)
SELECT report, label,
       row_number() OVER (PARTITION BY report, label ORDER BY name NULLS LAST) AS id, name,
       count(*) FILTER (is_open) AS cnt_open,
       count(nullif(salary_from, 0)) AS cnt_salary,
       ifnull(avg(pay), 0)::DOUBLE AS avg_salary,
       ifnull(min(pay), 0)::DOUBLE AS min_salary,
       ifnull(max(pay), 0)::DOUBLE AS max_salary,
       if(max_salary = 0, avg_salary, avg_salary / max_salary) AS ratio,
       count(DISTINCT vacancy_id) FILTER (intern_pay IS NOT NULL) AS intern_cnt,
       ifnull(avg(intern_pay), 0)::DOUBLE AS intern_avg,
       ifnull(min(intern_pay), 0)::DOUBLE AS intern_min,
       ifnull(max(intern_pay), 0)::DOUBLE AS intern_max,
       count(DISTINCT vacancy_id) FILTER (junior_pay IS NOT NULL) AS junior_cnt,
       ifnull(avg(junior_pay), 0)::DOUBLE AS junior_avg,
       ifnull(min(junior_pay), 0)::DOUBLE AS junior_min,
       ifnull(max(junior_pay), 0)::DOUBLE AS junior_max,
       count(DISTINCT vacancy_id) FILTER (middle_pay IS NOT NULL) AS middle_cnt,
       ifnull(avg(middle_pay), 0)::DOUBLE AS middle_avg,
       ifnull(min(middle_pay), 0)::DOUBLE AS middle_min,
       ifnull(max(middle_pay), 0)::DOUBLE AS middle_max,
       count(DISTINCT vacancy_id) FILTER (senior_pay IS NOT NULL) AS senior_cnt,
       ifnull(avg(senior_pay), 0)::DOUBLE AS senior_avg,
       ifnull(min(senior_pay), 0)::DOUBLE AS senior_min,
       ifnull(max(senior_pay), 0)::DOUBLE AS senior_max,
       count(DISTINCT vacancy_id) FILTER (lead_pay IS NOT NULL) AS lead_cnt,
       ifnull(avg(lead_pay), 0)::DOUBLE AS lead_avg,
       ifnull(min(lead_pay), 0)::DOUBLE AS lead_min,
       ifnull(max(lead_pay), 0)::DOUBLE AS lead_max,
       count(DISTINCT vacancy_id) FILTER (no_exp_pay IS NOT NULL) AS no_exp_cnt,
       ifnull(avg(no_exp_pay), 0)::DOUBLE AS no_exp_avg,
       ifnull(min(no_exp_pay), 0)::DOUBLE AS no_exp_min,
       ifnull(max(no_exp_pay), 0)::DOUBLE AS no_exp_max,
       count(DISTINCT vacancy_id) FILTER (low_exp_pay IS NOT NULL) AS low_exp_cnt,
       ifnull(avg(low_exp_pay), 0)::DOUBLE AS low_exp_avg,
       ifnull(min(low_exp_pay), 0)::DOUBLE AS low_exp_min,
       ifnull(max(low_exp_pay), 0)::DOUBLE AS low_exp_max,
       count(DISTINCT vacancy_id) FILTER (mid_exp_pay IS NOT NULL) AS mid_exp_cnt,
       ifnull(avg(mid_exp_pay), 0)::DOUBLE AS mid_exp_avg,
       ifnull(min(mid_exp_pay), 0)::DOUBLE AS mid_exp_min,
       ifnull(max(mid_exp_pay), 0)::DOUBLE AS mid_exp_max,
       count(DISTINCT vacancy_id) FILTER (high_exp_pay IS NOT NULL) AS high_exp_cnt,
       ifnull(avg(high_exp_pay), 0)::DOUBLE AS high_exp_avg,
       ifnull(min(high_exp_pay), 0)::DOUBLE AS high_exp_min,
       ifnull(max(high_exp_pay), 0)::DOUBLE AS high_exp_max
FROM cases
GROUP BY report, label, name
