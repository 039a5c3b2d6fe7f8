-- Newest quote time per product over every stored quote row.
SELECT product_id, max(date) AS max_date FROM price GROUP BY product_id
