SELECT DISTINCT
    run_at,
    TRY_CAST(item ->> '$.id' AS BIGINT) AS id,
    item ->> '$.name' AS vacancy_name,
    try_strptime(published[:19], '%Y-%m-%dT%H:%M:%S') AS published_at,
    coalesce((item -> '$.archived')::VARCHAR = '"true"', false) AS is_archive,
    coalesce((item ->> '$.type.id') = 'open', false) AS is_open,
    TRY_CAST(item ->> '$.employer.id' AS BIGINT) AS employer_id,
    item ->> '$.employer.name' AS employer_name,
    coalesce((item ->> '$.employer.accredited_it_employer') = 'true', false)
        AS is_accredited_it_employer,
    item ->> '$.experience.id' AS experience_id,
    item ->> '$.experience.name' AS experience_name,
    if(experience_id IS NULL, NULL, TRY_CAST(item ->> '$.area.id' AS BIGINT)) AS area_id,
    if(experience_name IS NULL, NULL, item ->> '$.area.name') AS area_name,
    TRY_CAST(item ->> '$.salary.from' AS DECIMAL(18, 2)) AS salary_from,
    TRY_CAST(item ->> '$.salary.to' AS DECIMAL(18, 2)) AS salary_to,
    item ->> '$.salary.currency' AS salary_currency,
    coalesce((item ->> '$.salary.gross') = 'true', false) AS is_gross
FROM (${page_items})
WHERE reason IS NULL
