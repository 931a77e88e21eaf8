SELECT type, grade, salary_currency, is_gross, count(*) AS offers,
       quantile_cont(amount::DOUBLE, 0.25) AS p25, quantile_cont(amount::DOUBLE, 0.5) AS p50,
       quantile_cont(amount::DOUBLE, 0.75) AS p75, quantile_cont(amount::DOUBLE, 0.9) AS p90
FROM (${stated_offers})
GROUP BY ALL
