WITH cells AS (
    FROM (SELECT run_at, COLUMNS(* EXCLUDE (run_at))::VARCHAR FROM stage_history)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (run_at))))
), counted AS (
    SELECT run_at, column_name, count(*) AS row_count, count(*) - count(value) AS null_count,
           count(*) FILTER (regexp_full_match(value, ' *')) AS blank_count,
           count(DISTINCT value) AS distinct_count, null_count / row_count AS null_share
    FROM cells
    GROUP BY run_at, column_name
)
SELECT *, lag(null_share) OVER (PARTITION BY column_name ORDER BY run_at) AS previous_null_share
FROM counted
