-- Rows referring to each soft-deleted product, which forbid purging it.
WITH candidates AS (SELECT DISTINCT id FROM product WHERE deleted IS NOT NULL)
SELECT DISTINCT c.id AS product_id, 'product' AS blocking_table, p.id AS blocking_id
FROM candidates c JOIN product p ON p.parent_id = c.id
UNION
SELECT DISTINCT c.id, 'price', p.id FROM candidates c JOIN price p ON p.product_id = c.id
UNION
SELECT DISTINCT c.id, 'purchase', p.id FROM candidates c JOIN purchase p ON p.product_id = c.id
