-- Quotes recorded more than seven days after their quote time.
WITH q AS (
    SELECT * FROM price QUALIFY row_number() OVER (PARTITION BY id ORDER BY _v DESC) = 1
)
SELECT id, product_id, date, created, price_in_cents,
       floor((epoch(created) - epoch(date)) / 86400)::BIGINT AS days_late
FROM q WHERE epoch(created) - epoch(date) > 7 * 86400
