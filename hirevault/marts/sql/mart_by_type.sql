WITH wanted(report, label, kind, type) AS (
    SELECT DISTINCT 'type', '', 'area', type FROM sat_vacancy WHERE type <> 'Another'
), pay_of AS (${mart_pay})
SELECT * EXCLUDE (report, label) RENAME (name AS vacancy_type) FROM (${mart_rows}) ORDER BY id
