-- Unweighted mean lot price against spend over quantity, rounded half away from zero in integers.
SELECT product_id, average_price_in_cents,
       CASE WHEN total_quantity <> 0 THEN (sign(total_product_price_in_cents::HUGEINT * total_quantity)
            * ((2 * abs(total_product_price_in_cents::HUGEINT) + abs(total_quantity::HUGEINT)) // (2 * abs(total_quantity::HUGEINT))))::BIGINT
       END AS weighted_price_in_cents,
       average_price_in_cents - CASE WHEN total_quantity <> 0 THEN (sign(total_product_price_in_cents::HUGEINT * total_quantity)
            * ((2 * abs(total_product_price_in_cents::HUGEINT) + abs(total_quantity::HUGEINT)) // (2 * abs(total_quantity::HUGEINT))))::BIGINT
       END AS gap_in_cents
FROM derived_products_avg_prices_paid
