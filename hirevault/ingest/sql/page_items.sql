-- Every item of a usable page, with the reason for rejecting it if there is one.
SELECT *, CASE
    WHEN NOT regexp_full_match(coalesce(item ->> '$.id', ''), '[0-9]{1,18}') THEN 'bad_id'
    WHEN NOT regexp_full_match(item ->> '$.employer.id', '[0-9]{1,18}') THEN 'bad_employer_id'
    WHEN NOT regexp_full_match(item ->> '$.area.id', '[0-9]{1,18}') THEN 'bad_area_id'
    WHEN published IS NULL THEN NULL
    WHEN NOT regexp_full_match(published, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d[+-]\d{4}')
        OR try_strptime(published[:19], '%Y-%m-%dT%H:%M:%S') IS NULL THEN 'bad_time'
    END AS reason
FROM (
    SELECT *, item ->> '$.published_at' AS published
    FROM (
        SELECT page_id, run_at, search_text, unnest(json_extract(doc, '$.items[*]')) AS item,
               unnest(range(len(json_extract(doc, '$.items[*]'))))::INTEGER AS item_no
        FROM (${page_envelopes})
        WHERE declared IS NOT NULL AND page_no < greatest(1, least(declared, 25))
    )
)
