-- Active purchases of missing or unreachable products, with the reason.
WITH RECURSIVE product_now AS (
    SELECT * FROM product QUALIFY row_number() OVER (PARTITION BY id ORDER BY _v DESC) = 1
), purchase_now AS (
    SELECT * FROM purchase QUALIFY row_number() OVER (PARTITION BY id ORDER BY _v DESC) = 1
), h(product_id) AS (
    SELECT id FROM product_now WHERE parent_id IS NULL
    UNION ALL
    SELECT c.id FROM product_now c JOIN h ON c.parent_id = h.product_id
)
SELECT u.id, u.product_id, u.quantity, u.total_price_in_cents,
       CASE WHEN p.id IS NULL THEN 'missing_product' ELSE 'unreachable_product' END AS reason
FROM purchase_now u LEFT JOIN product_now p ON p.id = u.product_id
WHERE u.deleted IS NULL AND u.product_id NOT IN (SELECT product_id FROM h)
