WITH wanted(report, label, kind, type) AS (VALUES ('employer', '', 'employer', 'Data Analyst')),
pay_of AS (${mart_pay})
SELECT * EXCLUDE (report, label) RENAME (name AS employer_name) FROM (${mart_rows}) ORDER BY id
