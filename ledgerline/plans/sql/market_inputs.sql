-- Inputs of the market comparisons: current rows, roots of products, and month starts.
WITH RECURSIVE product_now AS (
    SELECT * FROM product QUALIFY row_number() OVER (PARTITION BY id ORDER BY _v DESC) = 1
), purchase_now AS (
    SELECT * FROM purchase QUALIFY row_number() OVER (PARTITION BY id ORDER BY _v DESC) = 1
), price_now AS (
    SELECT * FROM price QUALIFY row_number() OVER (PARTITION BY id ORDER BY _v DESC) = 1
), h(product_id, root_parent_id, multiplier) AS (
    SELECT id, id, multiplier::DOUBLE FROM product_now WHERE parent_id IS NULL
    UNION ALL
    SELECT c.id, h.root_parent_id, c.multiplier::DOUBLE FROM product_now c JOIN h ON c.parent_id = h.product_id
), months AS (
    SELECT unnest(generate_series(TIMESTAMP '2019-02-01', TIMESTAMP '2026-06-01', INTERVAL 1 MONTH)) AS as_of
), purchase_then AS (
    SELECT as_of, v.* FROM months, (
        SELECT *, 0 AS src FROM purchase_now UNION ALL SELECT *, 1 FROM purchase_history) v
    WHERE v.updated <= as_of QUALIFY row_number() OVER (PARTITION BY as_of, id ORDER BY _v DESC, src) = 1
), price_then AS (
    SELECT as_of, v.* FROM months, (
        SELECT *, 0 AS src FROM price_now UNION ALL SELECT *, 1 FROM price_history) v
    WHERE v.updated <= as_of QUALIFY row_number() OVER (PARTITION BY as_of, id ORDER BY _v DESC, src) = 1
)
