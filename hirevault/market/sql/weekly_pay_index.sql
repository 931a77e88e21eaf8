WITH offers AS (
    SELECT DISTINCT id, date_trunc('week', published_at)::DATE AS week_start,
           type, grade, area_id, salary_currency, is_gross,
           ${offer_amount} AS amount
    FROM (${labelled_snapshots})
    WHERE published_at IS NOT NULL AND amount IS NOT NULL
), compared AS (
    SELECT *, median(amount::DECIMAL(30, 6)) OVER (PARTITION BY type, grade, area_id, salary_currency, is_gross) AS base,
           amount > 10 * base OR base > 10 * amount AS is_outlier
    FROM offers
)
SELECT type, week_start, count(*) AS offers, count(*) FILTER (is_outlier) AS outliers,
       100 * exp(avg(ln(amount::DOUBLE / base::DOUBLE)) FILTER (NOT is_outlier)) AS pay_index
FROM compared
GROUP BY ALL
