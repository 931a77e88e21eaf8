WITH pay AS (
    SELECT id, run_at, (${offer_amount}) AS amount,
           if(amount IS NULL, NULL, salary_currency) AS currency
    FROM stage_history
    QUALIFY row_number() OVER (
        PARTITION BY id, run_at
        ORDER BY published_at DESC, salary_from DESC, salary_to DESC, salary_currency DESC
    ) = 1
)
SELECT n.id, n.run_at, o.run_at AS previous_run_at,
       CASE WHEN o.amount IS NULL THEN 'disclosed'
            WHEN n.amount IS NULL THEN 'hidden'
            WHEN o.currency IS DISTINCT FROM n.currency THEN 'currency'
            WHEN n.amount > o.amount THEN 'raised'
            ELSE 'cut' END AS change,
       o.amount::DOUBLE AS old_amount, n.amount::DOUBLE AS new_amount,
       o.currency AS old_currency, n.currency AS new_currency
FROM pay n ASOF JOIN pay o ON o.id = n.id AND o.run_at < n.run_at
WHERE o.amount IS DISTINCT FROM n.amount OR o.currency IS DISTINCT FROM n.currency
