WITH types(type) AS (VALUES ('Data Engineer'), ('Data Analyst'), ('Data Scientist')),
wanted(report, label, kind, type) AS (
    SELECT DISTINCT 'type', 'all', 'area', type FROM sat_vacancy WHERE type <> 'Another'
    UNION ALL SELECT 'region', type, 'area', type FROM types
    UNION ALL SELECT 'employer', type, 'employer', type FROM types
), pay_of AS (${mart_pay})
SELECT * RENAME (label AS type_filter) FROM (${mart_rows})
