WITH offers AS (
    SELECT DISTINCT id, experience_id, salary_currency, salary_from, salary_to,
           (${offer_amount})::DOUBLE AS amount
    FROM stage_history
    WHERE amount IS NOT NULL
)
SELECT *, CASE WHEN salary_to > 0 AND salary_from > salary_to THEN 'reversed'
               WHEN 10 * amount < peer_median THEN 'too_low'
               WHEN amount > 10 * peer_median THEN 'too_high' END AS reason
FROM (
    SELECT *, median(amount) OVER (PARTITION BY experience_id, salary_currency) AS peer_median
    FROM offers
)
WHERE reason IS NOT NULL
