WITH live AS (
    SELECT DISTINCT area_id, id, published_at::DATE + unnest(range(31))::INTEGER AS day
    FROM stage_history
    WHERE published_at IS NOT NULL
)
SELECT area_id, day, count(*) AS live,
       count(*) FILTER (last_day IS DISTINCT FROM day - 1) AS started
FROM (SELECT *, lag(day) OVER (PARTITION BY area_id, id ORDER BY day) AS last_day FROM live)
GROUP BY area_id, day
