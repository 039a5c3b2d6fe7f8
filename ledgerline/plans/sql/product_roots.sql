-- Every product reachable from a root, by recursive descent from the roots.
WITH RECURSIVE product_now AS (
    SELECT * FROM product QUALIFY row_number() OVER (PARTITION BY id ORDER BY _v DESC) = 1
), h(product_id, root_parent_id, root_parent_name, parent_id) AS (
    SELECT id, id, name, parent_id FROM product_now WHERE parent_id IS NULL
    UNION ALL
    SELECT c.id, h.root_parent_id, h.root_parent_name, c.parent_id
    FROM product_now c JOIN h ON c.parent_id = h.product_id
)
SELECT * FROM h
