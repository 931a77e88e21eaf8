SELECT legacy_key, salary_key, count(DISTINCT id) AS vacancies,
       count(*) OVER (PARTITION BY legacy_key) > 1 AS collides,
       count(*) OVER (PARTITION BY salary_key) > 1 AS splits
FROM (
    SELECT *, concat(
        ifnull(regexp_replace(salary_from::VARCHAR, '\.00$|0$', ''), '0.0'),
        ifnull(regexp_replace(salary_to::VARCHAR, '\.00$|0$', ''), '0.0'),
        salary_currency, if(is_gross, 't', 'f')
    ) AS legacy_key
    FROM (${keyed_snapshots})
)
GROUP BY legacy_key, salary_key
