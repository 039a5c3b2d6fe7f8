-- Ids held by more than one row in the live extracts.
SELECT 'product' AS table_name, id, count(*) AS rows, count(DISTINCT _v) AS versions FROM product GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'price', id, count(*), count(DISTINCT _v) FROM price GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'purchase', id, count(*), count(DISTINCT _v) FROM purchase GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'person', id, count(*), count(DISTINCT _v) FROM person GROUP BY id HAVING count(*) > 1
