WITH staged AS (
    FROM stage_vacancy
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY published_at DESC, vacancy_name DESC, is_archive DESC, is_open DESC
    ) = 1
)
SELECT s.vacancy_id, h.external_id,
    list_concat(
        if(s.vacancy_name IS DISTINCT FROM n.vacancy_name, ['vacancy_name'], []),
        if(s.published_at IS DISTINCT FROM n.published_at, ['published_at'], []),
        if(s.is_archive IS DISTINCT FROM n.is_archive, ['is_archive'], []),
        if(s.is_open IS DISTINCT FROM n.is_open, ['is_open'], [])
    ) AS changed,
    concat(s.vacancy_name) <> concat(n.vacancy_name)
        OR nullif(s.published_at, '1900-01-01')
            IS DISTINCT FROM nullif(n.published_at, '1900-01-01')
        OR (s.is_archive IS TRUE) <> (n.is_archive IS TRUE)
        OR (s.is_open IS TRUE) <> (n.is_open IS TRUE) AS detected,
    (n.published_at < s.published_at) IS TRUE AS goes_back
FROM staged n
JOIN hub_vacancy h ON h.external_id = n.id::VARCHAR
JOIN sat_vacancy s USING (vacancy_id)
WHERE len(changed) > 0
