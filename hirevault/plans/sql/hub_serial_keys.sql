SELECT (SELECT coalesce(max(vacancy_id), 0) FROM hub_vacancy)
           + row_number() OVER (ORDER BY load_date, external_id) AS vacancy_id, *
FROM (SELECT id::VARCHAR AS external_id, min(run_at) AS load_date FROM stage_history GROUP BY id)
WHERE external_id NOT IN (SELECT external_id FROM hub_vacancy)
