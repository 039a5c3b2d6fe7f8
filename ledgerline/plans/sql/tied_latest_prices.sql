-- Products whose newest quote time carries two or more different prices.
WITH price_now AS (
    SELECT * FROM price QUALIFY row_number() OVER (PARTITION BY id ORDER BY _v DESC) = 1
), newest AS (
    SELECT product_id, max(date) AS max_date FROM price_now GROUP BY product_id
)
SELECT p.product_id, n.max_date, count(DISTINCT p.price_in_cents) AS distinct_prices,
       min(p.price_in_cents) AS min_price_in_cents, max(p.price_in_cents) AS max_price_in_cents
FROM price_now p JOIN newest n ON p.product_id = n.product_id AND p.date = n.max_date
GROUP BY p.product_id, n.max_date
HAVING count(DISTINCT p.price_in_cents) >= 2
