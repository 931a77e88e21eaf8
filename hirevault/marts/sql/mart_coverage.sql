WITH described AS (
    SELECT vacancy_id, list(DISTINCT l.kind) AS kinds
    FROM link_vacancy l JOIN (${all_satellites}) s ON s.kind = l.kind AND s.id = l.target_id
    GROUP BY vacancy_id
), marts(mart, place) AS (VALUES ('region', 'area'), ('employer', 'employer'))
SELECT mart, type,
       CASE WHEN ifnull(type, 'Another') = 'Another' THEN 'no_type'
            WHEN list_contains(kinds, place) IS NOT TRUE THEN 'no_' || place
            WHEN NOT list_contains(kinds, 'experience') THEN 'no_experience'
            ELSE 'counted' END AS outcome,
       count(*) AS vacancies
FROM sat_vacancy LEFT JOIN described USING (vacancy_id), marts
GROUP BY ALL
