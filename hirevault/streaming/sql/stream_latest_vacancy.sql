SELECT id, published_at, run_at, vacancy_name, is_open, employer_id, area_id,
       salary_from, salary_to, salary_currency, min(run_at) OVER (PARTITION BY id) AS first_run_at
FROM stage_history
QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY published_at DESC, run_at DESC, vacancy_name DESC, is_open DESC, employer_id DESC,
             area_id DESC, salary_from DESC, salary_to DESC, salary_currency DESC
) = 1
