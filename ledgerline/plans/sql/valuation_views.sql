-- The nine valuation views over product, purchase and price, written for DuckDB.
-- {product}, {purchase} and {price} stand for the input relations.
-- An independent formulation of the Spark plans, used to test them: the hierarchy
-- is a recursive descent from the roots, the newest quotes a join to the maximum
-- date, and exact roundings are done in integers (unit prices in ten-thousandths).
WITH RECURSIVE
product_now AS (
    SELECT * FROM {product} QUALIFY row_number() OVER (PARTITION BY id ORDER BY _v DESC) = 1
),
purchase_now AS (
    SELECT * FROM {purchase} QUALIFY row_number() OVER (PARTITION BY id ORDER BY _v DESC) = 1
),
price_now AS (
    SELECT * FROM {price} QUALIFY row_number() OVER (PARTITION BY id ORDER BY _v DESC) = 1
),
product_hierarchy(product_id, root_parent_id, root_parent_name, parent_id) AS (
    SELECT id, id, name, parent_id FROM product_now WHERE parent_id IS NULL
    UNION ALL
    SELECT c.id, h.root_parent_id, h.root_parent_name, c.parent_id
    FROM product_now c JOIN product_hierarchy h ON c.parent_id = h.product_id
),
lots AS (
    SELECT product_id, quantity, total_price_in_cents,
           CASE WHEN quantity <> 0 THEN
               sign(total_price_in_cents::HUGEINT * quantity)
               * ((20000 * abs(total_price_in_cents::HUGEINT) + abs(quantity::HUGEINT)) // (2 * abs(quantity::HUGEINT)))
           END AS unit_e4
    FROM purchase_now WHERE deleted IS NULL
),
lot_sums AS (
    SELECT product_id, sum(unit_e4) AS s, count(unit_e4) AS n,
           sum(quantity)::BIGINT AS total_quantity,
           sum(total_price_in_cents)::BIGINT AS total_product_price_in_cents
    FROM lots GROUP BY product_id
),
derived_products_avg_prices_paid AS (
    SELECT l.product_id,
           CASE WHEN l.n > 0 THEN (sign(l.s) * ((2 * abs(l.s) + 10000 * l.n) // (20000 * l.n)))::BIGINT END
               AS average_price_in_cents,
           l.total_quantity,
           p.multiplier AS product_multiplier,
           h.root_parent_id, h.root_parent_name,
           l.total_quantity::DOUBLE * p.multiplier::DOUBLE AS root_product_quantity,
           l.total_product_price_in_cents
    FROM lot_sums l
    JOIN product_now p ON p.id = l.product_id
    JOIN product_hierarchy h ON h.product_id = l.product_id
),
base_products_avg_prices_paid AS (
    SELECT root_parent_id, any_value(root_parent_name) AS root_parent_name,
           round_even(sum(total_product_price_in_cents)::DOUBLE / nullif(sum(root_product_quantity), 0), 0)::BIGINT
               AS root_average_price_in_cents
    FROM derived_products_avg_prices_paid GROUP BY root_parent_id
),
newest AS (
    SELECT product_id, max(date) AS max_date FROM price_now GROUP BY product_id
),
latest_prices AS (
    SELECT DISTINCT p.product_id, p.price_in_cents, n.max_date
    FROM price_now p JOIN newest n ON p.product_id = n.product_id AND p.date = n.max_date
),
base_products_current_values AS (
    SELECT l.product_id, l.price_in_cents AS current_price_in_cents, b.root_average_price_in_cents,
           l.price_in_cents - b.root_average_price_in_cents AS price_difference_in_cents
    FROM latest_prices l JOIN base_products_avg_prices_paid b ON b.root_parent_id = l.product_id
),
base_products_current_difference AS (
    SELECT v.product_id, v.price_difference_in_cents, sum(d.root_product_quantity) AS total_root_quantity,
           round_even(v.price_difference_in_cents * sum(d.root_product_quantity), 0)::BIGINT AS total_difference
    FROM base_products_current_values v
    LEFT JOIN derived_products_avg_prices_paid d ON d.root_parent_id = v.product_id
    GROUP BY v.product_id, v.price_difference_in_cents
),
derived_products_current_values AS (
    SELECT l.product_id, l.price_in_cents AS current_price_in_cents, d.average_price_in_cents,
           l.price_in_cents - d.average_price_in_cents AS price_difference_in_cents
    FROM latest_prices l JOIN derived_products_avg_prices_paid d ON d.product_id = l.product_id
),
derived_products_current_difference AS (
    SELECT v.product_id, v.price_difference_in_cents, sum(d.total_quantity)::BIGINT AS total_quantity,
           (v.price_difference_in_cents * sum(d.total_quantity))::BIGINT AS total_difference
    FROM derived_products_current_values v
    LEFT JOIN derived_products_avg_prices_paid d ON d.product_id = v.product_id
    GROUP BY v.product_id, v.price_difference_in_cents
),
base_products_current_total_difference AS (
    SELECT sum(total_difference)::BIGINT AS total_difference FROM base_products_current_difference
),
derived_products_current_total_difference AS (
    SELECT sum(total_difference)::BIGINT AS total_difference FROM derived_products_current_difference
),
current_total_differences AS (
    SELECT 'Non-Root Products' AS name, total_difference FROM derived_products_current_total_difference
    UNION ALL
    SELECT 'Root Products' AS name, total_difference FROM base_products_current_total_difference
)
