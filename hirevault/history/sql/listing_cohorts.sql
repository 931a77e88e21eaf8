WITH lives AS (
    SELECT date_trunc('week', min(published_at))::DATE AS cohort_week,
           first(experience_id ORDER BY published_at, experience_id NULLS LAST) AS experience_id,
           (date_sub('hour', min(published_at), max(published_at)) // 168)::INTEGER AS age_weeks
    FROM stage_history
    WHERE published_at IS NOT NULL
    GROUP BY id
), ages AS (
    SELECT *, count(*) AS vacancies FROM lives GROUP BY ALL
)
SELECT a.*, (sum(b.vacancies) FILTER (b.age_weeks >= a.age_weeks))::BIGINT AS lasting,
       lasting / sum(b.vacancies) AS lasting_share
FROM ages a
JOIN ages b ON a.cohort_week = b.cohort_week
    AND a.experience_id IS NOT DISTINCT FROM b.experience_id
GROUP BY 1, 2, 3, 4
