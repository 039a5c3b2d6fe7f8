-- Newest time each distinct price of a product was quoted, over one row per price id.
WITH price_now AS (
    SELECT * FROM price QUALIFY row_number() OVER (PARTITION BY id ORDER BY _v DESC) = 1
)
SELECT product_id, price_in_cents, max(date) AS max_date FROM price_now GROUP BY product_id, price_in_cents
