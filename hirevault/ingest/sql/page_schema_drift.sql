WITH items AS (
    SELECT row_number() OVER () AS item_no, count(*) OVER (PARTITION BY run_at) AS run_items, *
    FROM (SELECT run_at, unnest(json_extract(doc, '$.items[*]')) AS item FROM (${page_envelopes}))
    WHERE json_type(item) = 'OBJECT'
), fields AS (
    SELECT item_no, run_at, run_items, member.key AS path, member.value
    FROM items, json_each(item) AS member
), paths AS (
    FROM fields
    UNION ALL
    SELECT item_no, run_at, run_items, fields.path || '.' || part.key, part.value
    FROM fields, json_each(fields.value) AS part
    WHERE json_type(fields.value) = 'OBJECT'
)
SELECT run_at, path,
       CASE WHEN json_type(value) = 'VARCHAR' THEN 'string'
            WHEN json_type(value) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE coalesce(lower(json_type(value)), 'null') END AS json_type,
       count(DISTINCT item_no) AS item_count, count(DISTINCT item_no) / max(run_items) AS share
FROM paths
GROUP BY ALL
