-- Gaps and excesses of each history table against its live rows.
WITH RECURSIVE
live AS (
    SELECT 'product_history' AS t, id, max(_v) AS v FROM product GROUP BY id
    UNION ALL SELECT 'price_history', id, max(_v) FROM price GROUP BY id
    UNION ALL SELECT 'purchase_history', id, max(_v) FROM purchase GROUP BY id
    UNION ALL SELECT 'person_history', id, max(_v) FROM person GROUP BY id
),
hist AS (
    SELECT 'product_history' AS t, id, _v, count(*) AS n FROM product_history GROUP BY id, _v
    UNION ALL SELECT 'price_history', id, _v, count(*) FROM price_history GROUP BY id, _v
    UNION ALL SELECT 'purchase_history', id, _v, count(*) FROM purchase_history GROUP BY id, _v
    UNION ALL SELECT 'person_history', id, _v, count(*) FROM person_history GROUP BY id, _v
),
expected AS (
    SELECT t, id, unnest(range(1, v)) AS _v FROM live WHERE v > 1
)
SELECT t AS table_name, id, _v, 'repeated' AS problem FROM hist WHERE n > 1
UNION ALL
SELECT h.t, h.id, h._v, 'no_live_row' FROM hist h ANTI JOIN live l ON l.t = h.t AND l.id = h.id
UNION ALL
SELECT h.t, h.id, h._v, 'not_older' FROM hist h JOIN live l ON l.t = h.t AND l.id = h.id WHERE h._v >= l.v
UNION ALL
SELECT e.t, e.id, e._v, 'missing' FROM expected e ANTI JOIN hist h ON h.t = e.t AND h.id = e.id AND h._v = e._v
