-- Unit price of every lot in ten-thousandths, rounded half away from zero, then to whole cents.
WITH purchase_now AS (
    SELECT * FROM purchase QUALIFY row_number() OVER (PARTITION BY id ORDER BY _v DESC) = 1
), units AS (
    SELECT id, product_id, deleted,
           CASE WHEN quantity <> 0 THEN
               sign(total_price_in_cents::HUGEINT * quantity)
               * ((20000 * abs(total_price_in_cents::HUGEINT) + abs(quantity::HUGEINT)) // (2 * abs(quantity::HUGEINT)))
           END AS e4
    FROM purchase_now
)
SELECT id, product_id, (e4::DECIMAL(24, 0) * 0.0001::DECIMAL(5, 4))::DECIMAL(24, 4) AS unit_price_in_cents,
       (sign(e4) * ((abs(e4) + 5000) // 10000))::BIGINT AS rounded_unit_price_in_cents, deleted
FROM units
