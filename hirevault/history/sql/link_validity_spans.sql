WITH runs AS (
    SELECT run_at, row_number() OVER (ORDER BY run_at) AS run_no,
           lead(run_at) OVER (ORDER BY run_at) AS next_run
    FROM (SELECT DISTINCT run_at FROM stage_history)
), shown AS (
    SELECT DISTINCT kind, id, target_key, run_at
    FROM (${keyed_snapshots}), LATERAL (
        VALUES ('employer', employer_id::VARCHAR), ('experience', experience_id),
               ('area', area_id::VARCHAR), ('salary', salary_key)
    ) AS targets(kind, target_key)
    WHERE target_key IS NOT NULL
), islands AS (
    SELECT *,
           run_no - row_number() OVER (PARTITION BY kind, id, target_key ORDER BY run_no) AS island
    FROM shown JOIN runs USING (run_at)
)
SELECT kind, id, target_key, min(run_at) AS date_from,
       if(count(next_run) = count(*), max(next_run), NULL) AS date_to, count(*) AS runs
FROM islands
GROUP BY kind, id, target_key, island
