WITH names AS (
    SELECT employer_id, run_at, employer_name
    FROM stage_history
    WHERE employer_id IS NOT NULL AND employer_name <> ''
    GROUP BY employer_id, run_at, employer_name
    QUALIFY row_number() OVER (
        PARTITION BY employer_id, run_at ORDER BY count(DISTINCT id) DESC, employer_name
    ) = 1
)
SELECT n.employer_id, n.run_at, o.run_at AS previous_run_at,
       o.employer_name AS old_name, n.employer_name AS new_name,
       replace(lower(old_name), ' ', '') = replace(lower(new_name), ' ', '') AS cosmetic
FROM names n ASOF JOIN names o ON o.employer_id = n.employer_id AND o.run_at < n.run_at
WHERE old_name <> new_name
