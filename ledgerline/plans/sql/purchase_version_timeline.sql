-- Every purchase version with its validity interval; the live row wins a shared version.
WITH live AS (
    SELECT *, true AS is_current FROM purchase QUALIFY row_number() OVER (PARTITION BY id ORDER BY _v DESC) = 1
), versions AS (
    SELECT * FROM live
    UNION ALL
    SELECT DISTINCT ON (h.id, h._v) h.*, false FROM purchase_history h ANTI JOIN live l ON l.id = h.id AND l._v = h._v
)
SELECT id, _v, product_id, quantity, total_price_in_cents, included_costs_in_cents, deleted,
       updated AS valid_from, lead(updated) OVER (PARTITION BY id ORDER BY _v) AS valid_to, is_current
FROM versions
