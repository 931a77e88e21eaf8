SELECT page_id, -1 AS item_no, run_at, if(doc IS NULL, 'not_json', 'no_pages') AS reason
FROM (${page_envelopes})
WHERE declared IS NULL
UNION ALL
SELECT page_id, item_no, run_at, reason FROM (${page_items}) WHERE reason IS NOT NULL
