-- (id, _v) pairs held by more than one row in the history extracts.
SELECT 'product_history' AS table_name, id, _v, count(*) AS rows FROM product_history GROUP BY id, _v HAVING count(*) > 1
UNION ALL SELECT 'price_history', id, _v, count(*) FROM price_history GROUP BY id, _v HAVING count(*) > 1
UNION ALL SELECT 'purchase_history', id, _v, count(*) FROM purchase_history GROUP BY id, _v HAVING count(*) > 1
UNION ALL SELECT 'person_history', id, _v, count(*) FROM person_history GROUP BY id, _v HAVING count(*) > 1
