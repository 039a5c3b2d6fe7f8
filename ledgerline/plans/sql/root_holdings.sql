-- Per root: purchased products below it, root units held and spend.
SELECT root_parent_id, any_value(root_parent_name) AS root_parent_name, count(*) AS products,
       sum(root_product_quantity) AS total_root_quantity, sum(total_product_price_in_cents)::BIGINT AS total_spend_in_cents
FROM derived_products_avg_prices_paid GROUP BY root_parent_id
