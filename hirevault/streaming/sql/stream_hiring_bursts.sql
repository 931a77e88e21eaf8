WITH gaps AS (
    SELECT employer_id, id, published_at, published_at >= lag(published_at) OVER (
        PARTITION BY employer_id ORDER BY published_at
    ) + INTERVAL 2 HOUR AS breaks
    FROM stage_history
    WHERE employer_id IS NOT NULL AND published_at IS NOT NULL
), bursts AS (
    SELECT *,
           count(*) FILTER (breaks) OVER (PARTITION BY employer_id ORDER BY published_at) AS burst
    FROM gaps
)
SELECT employer_id, min(published_at) AS first_published, max(published_at) AS last_published,
       count(DISTINCT id) AS vacancies
FROM bursts
GROUP BY employer_id, burst
HAVING vacancies >= 3
