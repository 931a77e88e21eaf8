-- Every snapshot row with its salary key.
SELECT *, concat(ifnull(salary_from, 0), '|', ifnull(salary_to, 0), '|', salary_currency, '|',
                 if(is_gross, 't', 'f')) AS salary_key
FROM stage_history
