WITH names AS (
    SELECT DISTINCT trim(regexp_replace(lower(employer_name), ' +', ' ', 'g'), ' ') AS name
    FROM sat_employer
), trigrams AS (
    SELECT *, count(*) OVER (PARTITION BY name) AS size
    FROM (
        SELECT DISTINCT name, substring(name, unnest(range(1, length(name) - 1)), 3) AS trigram
        FROM names
    )
)
SELECT a.name AS name_a, b.name AS name_b, count(*) / (a.size + b.size - count(*)) AS similarity
FROM trigrams a JOIN trigrams b ON a.trigram = b.trigram AND a.name < b.name
GROUP BY a.name, b.name, a.size, b.size
HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
