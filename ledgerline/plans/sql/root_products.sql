-- Parentless products, each as its own root.
SELECT id AS product_id, id AS root_parent_id, name AS root_parent_name, parent_id
FROM product QUALIFY row_number() OVER (PARTITION BY id ORDER BY _v DESC) = 1 AND parent_id IS NULL
