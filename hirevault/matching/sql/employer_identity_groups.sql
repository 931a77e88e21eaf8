WITH RECURSIVE marks AS (
    SELECT DISTINCT employer_id, unnest([
        'id ' || id,
        'name ' || nullif(trim(regexp_replace(lower(employer_name), ' +', ' ', 'g'), ' '), '')
    ]) AS mark
    FROM stage_history
    WHERE employer_id IS NOT NULL
), edges AS (
    SELECT DISTINCT a.employer_id, b.employer_id AS other FROM marks a JOIN marks b USING (mark)
), reachable(employer_id, other) AS (
    FROM edges
    UNION
    SELECT r.employer_id, e.other FROM reachable r JOIN edges e ON e.employer_id = r.other
)
SELECT employer_id, min(other) AS group_id, count(*) AS group_size FROM reachable GROUP BY ALL
