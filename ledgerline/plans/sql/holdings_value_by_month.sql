-- Each month's holdings per root, valued at the last quote of each product up to the month's start.
, held AS (
    SELECT as_of, product_id, sum(quantity) AS quantity, sum(total_price_in_cents) AS spend
    FROM months JOIN purchase_now ON date < as_of::DATE WHERE deleted IS NULL GROUP BY ALL
), priced AS (
    SELECT as_of, product_id, arg_max(price_in_cents, (date, id)) AS price
    FROM months JOIN price_now ON date <= as_of GROUP BY ALL
)
SELECT as_of, root_parent_id, sum(quantity * multiplier), sum(spend)::BIGINT, sum(quantity * price)::DECIMAL(38,0),
       coalesce(sum(spend) FILTER (price IS NULL), 0)::BIGINT
FROM held JOIN h USING (product_id) LEFT JOIN priced USING (as_of, product_id) GROUP BY ALL
