SELECT employer_id, first(employer_name ORDER BY run_at, employer_name NULLS LAST) AS employer_name,
       min(run_at) AS first_run_at, max(run_at) AS last_run_at, count(DISTINCT id) AS vacancies
FROM stage_history
WHERE employer_id IS NOT NULL AND employer_id::VARCHAR NOT IN (SELECT external_id FROM hub_employer)
GROUP BY employer_id
