-- Active purchases of reachable products with multiplier and root.
WITH RECURSIVE product_now AS (
    SELECT * FROM product QUALIFY row_number() OVER (PARTITION BY id ORDER BY _v DESC) = 1
), purchase_now AS (
    SELECT * FROM purchase QUALIFY row_number() OVER (PARTITION BY id ORDER BY _v DESC) = 1
), h(product_id, root_parent_id, root_parent_name) AS (
    SELECT id, id, name FROM product_now WHERE parent_id IS NULL
    UNION ALL
    SELECT c.id, h.root_parent_id, h.root_parent_name FROM product_now c JOIN h ON c.parent_id = h.product_id
)
SELECT u.id, u.product_id, u.quantity, u.total_price_in_cents, p.multiplier, h.root_parent_id, h.root_parent_name
FROM purchase_now u JOIN h ON h.product_id = u.product_id JOIN product_now p ON p.id = u.product_id
WHERE u.deleted IS NULL
