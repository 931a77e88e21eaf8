-- The salary satellite's rows that have an amount.
SELECT salary_id, salary_currency, is_gross, (${offer_amount}) AS amount
FROM sat_salary
WHERE amount IS NOT NULL
