WITH phrases(search_no, phrase) AS (
    VALUES (1, 'Data Engineer'), (1, 'Инженер данных'), (1, 'Дата Инженер'),
           (2, 'Data Analyst'), (2, 'Аналитик данных'), (3, 'Data Scientist')
), hits AS (
    SELECT run_at, search_no, id, max(published_at) AS published_at
    FROM stage_history JOIN phrases ON contains(vacancy_name, phrase)
    GROUP BY ALL
), listed AS (
    SELECT *, count(*) OVER (PARTITION BY run_at, search_no) AS found,
           row_number() OVER (
               PARTITION BY run_at, search_no ORDER BY published_at DESC NULLS LAST, id
           )::INTEGER AS place
    FROM hits
)
SELECT run_at, search_no, place AS position, (place - 1) // 100 AS page_no, id, published_at, found
FROM listed
WHERE place <= 2500
