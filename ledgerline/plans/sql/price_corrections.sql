-- Consecutive quote versions whose date or price differ; the live row wins a shared version.
WITH live AS (
    SELECT * FROM price QUALIFY row_number() OVER (PARTITION BY id ORDER BY _v DESC) = 1
), versions AS (
    SELECT id, _v, product_id, date, price_in_cents, updated FROM live
    UNION ALL
    SELECT DISTINCT ON (h.id, h._v) h.id, h._v, h.product_id, h.date, h.price_in_cents, h.updated
    FROM price_history h ANTI JOIN live l ON l.id = h.id AND l._v = h._v
)
SELECT k.id, k._v, k.product_id, p.date AS previous_date, k.date, p.price_in_cents AS previous_price_in_cents,
       k.price_in_cents, k.price_in_cents - p.price_in_cents AS change_in_cents, k.updated AS corrected_at
FROM versions k JOIN versions p ON p.id = k.id AND p._v = k._v - 1
WHERE k.date IS DISTINCT FROM p.date OR k.price_in_cents IS DISTINCT FROM p.price_in_cents
