WITH core_rows AS (
    SELECT 'hub_' AS prefix, kind, 1 AS one FROM (${all_hubs})
    UNION ALL SELECT 'sat_', kind, 1 FROM (${all_satellites})
    UNION ALL SELECT 'link_vacancy_', kind, 1 FROM link_vacancy
)
SELECT 'core' AS layer, prefix || kind AS table_name, count(one) AS row_count
FROM (${core_tables}) LEFT JOIN core_rows USING (prefix, kind)
GROUP BY prefix, kind
UNION ALL SELECT 'stage', 'vacancy', count(*) FROM stage_vacancy
UNION ALL SELECT 'proc', 'settings', 0
