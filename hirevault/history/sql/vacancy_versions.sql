WITH standing AS (
    SELECT *, json_array(vacancy_name, is_open, employer_id, area_id, salary_from::VARCHAR,
                         salary_to::VARCHAR, salary_currency) AS version
    FROM stage_history
    QUALIFY row_number() OVER (
        PARTITION BY id, run_at
        ORDER BY published_at DESC, vacancy_name DESC, is_open DESC, employer_id DESC, area_id DESC,
                 salary_from DESC, salary_to DESC, salary_currency DESC
    ) = 1
), starts AS (
    FROM standing
    QUALIFY version IS DISTINCT FROM lag(version) OVER (PARTITION BY id ORDER BY run_at)
)
SELECT id, (row_number() OVER runs)::INTEGER AS version_no, vacancy_name, is_open, employer_id,
       area_id, salary_from, salary_to, salary_currency,
       run_at AS valid_from, lead(run_at) OVER runs AS valid_to
FROM starts
WINDOW runs AS (PARTITION BY id ORDER BY run_at)
