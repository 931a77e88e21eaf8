WITH hubs AS (${all_hubs}),
satellites AS (${all_satellites}),
links AS (FROM link_vacancy WHERE kind IN ('employer', 'experience', 'area', 'salary'))
SELECT kind, 'satellite_without_hub' AS problem, id AS row_id, id AS missing_id
FROM satellites ANTI JOIN hubs USING (kind, id)
UNION ALL
SELECT kind, 'hub_without_satellite', id, id FROM hubs ANTI JOIN satellites USING (kind, id)
UNION ALL
SELECT kind, 'link_without_vacancy', link_id, vacancy_id
FROM links ANTI JOIN hub_vacancy USING (vacancy_id)
UNION ALL
SELECT kind, 'link_without_target', link_id, target_id
FROM links ANTI JOIN hubs ON hubs.kind = links.kind AND hubs.id = links.target_id
