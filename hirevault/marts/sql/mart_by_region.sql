WITH wanted(report, label, kind, type) AS (VALUES ('region', '', 'area', 'Data Engineer')),
pay_of AS (${mart_pay})
SELECT * EXCLUDE (report, label) RENAME (name AS area_name) FROM (${mart_rows}) ORDER BY id
