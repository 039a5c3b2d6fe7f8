-- References to product ids that do not exist.
SELECT DISTINCT 'product' AS table_name, id, 'parent_id' AS column_name, parent_id AS missing_id
FROM product WHERE parent_id IS NOT NULL AND parent_id NOT IN (SELECT id FROM product)
UNION
SELECT DISTINCT 'price', id, 'product_id', product_id FROM price
WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT id FROM product)
UNION
SELECT DISTINCT 'purchase', id, 'product_id', product_id FROM purchase
WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT id FROM product)
