WITH hubs AS (
    SELECT kind, id, first_value(id) OVER (
        PARTITION BY kind, record_source, external_id ORDER BY load_date, id
    ) AS survivor
    FROM (${all_hubs})
)
SELECT l.kind, coalesce(v.survivor, l.vacancy_id) AS vacancy_id,
       coalesce(t.survivor, l.target_id) AS target_id, min(link_id) AS link_id,
       min(date_from) AS date_from, if(bool_or(date_to IS NULL), NULL, max(date_to)) AS date_to,
       count(*) AS merged_links
FROM link_vacancy l
LEFT JOIN hubs v ON v.kind = 'vacancy' AND v.id = l.vacancy_id
LEFT JOIN hubs t ON t.kind = l.kind AND t.id = l.target_id
GROUP BY 1, 2, 3
