WITH hubs AS (${all_hubs}),
rules(prefix, rule) AS (
    VALUES ('hub_', 'not_null'), ('hub_', 'primary_key'), ('hub_', 'business_key'),
           ('sat_', 'not_null'), ('sat_', 'primary_key'), ('sat_', 'hub_exists'),
           ('link_vacancy_', 'not_null'), ('link_vacancy_', 'primary_key'),
           ('link_vacancy_', 'vacancy_exists'), ('link_vacancy_', 'target_exists')
), judged AS (
    SELECT 'hub_' AS prefix, kind, [
        if(id IS NULL OR record_source IS NULL OR load_date IS NULL OR external_id IS NULL,
           'not_null', ''),
        if(count(*) OVER (PARTITION BY kind, id) > 1, 'primary_key', ''),
        if(count(*) OVER (PARTITION BY kind, record_source, external_id) > 1, 'business_key', '')
    ] AS broken
    FROM hubs
    UNION ALL
    SELECT 'sat_', kind, [
        if(id IS NULL OR record_source IS NULL OR load_date IS NULL, 'not_null', ''),
        if(count(*) OVER (PARTITION BY kind, id) > 1, 'primary_key', ''),
        if(EXISTS (FROM hubs h WHERE h.kind = s.kind AND h.id = s.id), '', 'hub_exists')
    ]
    FROM (${all_satellites}) s
    UNION ALL
    SELECT 'link_vacancy_', kind, [
        if(link_id IS NULL OR vacancy_id IS NULL OR target_id IS NULL OR date_from IS NULL,
           'not_null', ''),
        if(count(*) OVER (PARTITION BY kind, link_id) > 1, 'primary_key', ''),
        if(EXISTS (FROM hub_vacancy h WHERE h.vacancy_id = l.vacancy_id), '', 'vacancy_exists'),
        if(EXISTS (FROM hubs h WHERE h.kind = l.kind AND h.id = l.target_id), '', 'target_exists')
    ]
    FROM link_vacancy l
)
SELECT prefix || kind AS table_name, rule, count(broken) AS checked,
       count(*) FILTER (list_contains(broken, rule)) AS violations, violations = 0 AS passed
FROM (${core_tables}) JOIN rules USING (prefix) LEFT JOIN judged USING (prefix, kind)
GROUP BY prefix, kind, rule
