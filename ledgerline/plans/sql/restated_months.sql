-- Cost and value per month and root from the rows known at the time, beside those known now.
, held AS (
    SELECT 'then' AS side, as_of, product_id, sum(quantity) AS quantity, sum(total_price_in_cents) AS spend
    FROM purchase_then WHERE deleted IS NULL AND date < as_of::DATE GROUP BY ALL
    UNION ALL
    SELECT 'now', as_of, product_id, sum(quantity), sum(total_price_in_cents)
    FROM months JOIN purchase_now ON date < as_of::DATE WHERE deleted IS NULL GROUP BY ALL
), priced AS (
    SELECT 'then' AS side, as_of, product_id, arg_max(price_in_cents, (date, id)) AS price
    FROM price_then WHERE date <= as_of GROUP BY ALL
    UNION ALL
    SELECT 'now', as_of, product_id, arg_max(price_in_cents, (date, id)) FROM months JOIN price_now ON date <= as_of GROUP BY ALL
)
SELECT as_of, root_parent_id, (sum(spend) FILTER (side = 'then'))::BIGINT, (sum(spend) FILTER (side = 'now'))::BIGINT,
       (sum(quantity * price) FILTER (side = 'then'))::DECIMAL(38,0), (sum(quantity * price) FILTER (side = 'now'))::DECIMAL(38,0)
FROM held JOIN h USING (product_id) LEFT JOIN priced USING (side, as_of, product_id) GROUP BY ALL
