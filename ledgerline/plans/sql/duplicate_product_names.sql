-- Products whose name key (trailing spaces dropped, lower case, sharp s as s, accents stripped) is shared.
WITH product_now AS (
    SELECT * FROM product QUALIFY row_number() OVER (PARTITION BY id ORDER BY _v DESC) = 1
), keyed AS (
    SELECT id, name, strip_accents(replace(lower(rtrim(name, ' ')), 'ß', 's')) AS k
    FROM product_now WHERE name IS NOT NULL
), groups AS (
    SELECT k, min(id) AS first_id, count(*) AS group_size FROM keyed GROUP BY k HAVING count(*) > 1
), seconds AS (
    SELECT m.k, min(m.id) AS second_id FROM keyed m JOIN groups g ON g.k = m.k AND m.id <> g.first_id GROUP BY m.k
)
SELECT m.id, m.name, CASE WHEN m.id = g.first_id THEN s.second_id ELSE g.first_id END AS clash_with, g.group_size
FROM keyed m JOIN groups g ON g.k = m.k JOIN seconds s ON s.k = m.k
