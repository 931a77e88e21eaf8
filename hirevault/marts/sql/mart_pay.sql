-- Each offer's pay as the marts count it.
SELECT salary_id, salary_from + salary_to * 0.5 AS pay FROM sat_salary
