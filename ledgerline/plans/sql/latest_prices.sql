-- Distinct prices at each product's newest quote time, over one row per price id.
WITH price_now AS (
    SELECT * FROM price QUALIFY row_number() OVER (PARTITION BY id ORDER BY _v DESC) = 1
), newest AS (
    SELECT product_id, max(date) AS max_date FROM price_now GROUP BY product_id
)
SELECT DISTINCT p.product_id, p.price_in_cents, n.max_date
FROM price_now p JOIN newest n ON p.product_id = n.product_id AND p.date = n.max_date
