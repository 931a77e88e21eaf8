SELECT * RENAME (
    intern_min AS intern_max, intern_max AS intern_min, lead_min AS lead_max, lead_max AS lead_min
)
FROM (${mart_by_type})
ORDER BY id
