-- For each purchase, the last quote before the next day of its product and of its root.
, q AS (
    SELECT product_id, date, price_in_cents FROM price_now
    QUALIFY row_number() OVER (PARTITION BY product_id, date ORDER BY id DESC) = 1
), p AS (
    SELECT u.id, u.product_id, h.root_parent_id, h.multiplier, u.quantity, u.total_price_in_cents,
           u.date::TIMESTAMP + INTERVAL 1 DAY AS next_day
    FROM purchase_now u JOIN h USING (product_id) WHERE u.deleted IS NULL
)
SELECT p.id, p.product_id, p.root_parent_id, a.price_in_cents, p.total_price_in_cents - p.quantity * a.price_in_cents,
       b.price_in_cents, p.quantity::DOUBLE * p.multiplier * b.price_in_cents
FROM p ASOF LEFT JOIN q a ON p.product_id = a.product_id AND p.next_day > a.date
       ASOF LEFT JOIN q b ON p.root_parent_id = b.product_id AND p.next_day > b.date
