WITH lists(list_no, types) AS (
    VALUES (1, ['Data Engineer', 'Data Analyst', 'Data Scientist']),
           (2, ['Data Analyst', 'Data Scientist', 'Data Analyst', NULL, 'data engineer']),
           (3, [])
), wanted(report, label, kind, type) AS (
    SELECT DISTINCT 'region', list_no, 'area', unnest(types) FROM lists
), pay_of AS (${mart_pay})
SELECT * EXCLUDE (report) RENAME (label AS list_no, name AS area_name) FROM (${mart_rows})
