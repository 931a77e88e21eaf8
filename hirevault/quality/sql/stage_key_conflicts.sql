SELECT run_at, kind, external_id, count(DISTINCT version) AS versions, count(*) AS stage_rows
FROM stage_history, LATERAL (
    VALUES ('vacancy', id::VARCHAR, json_array(vacancy_name, published_at, is_archive, is_open)),
           ('employer', employer_id::VARCHAR, json_array(employer_name, is_accredited_it_employer)),
           ('experience', experience_id, json_array(experience_name)),
           ('area', area_id::VARCHAR, json_array(area_name))
) AS keyed(kind, external_id, version)
WHERE external_id IS NOT NULL
GROUP BY ALL
HAVING versions > 1
