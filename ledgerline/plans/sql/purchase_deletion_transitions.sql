-- Soft delete, restore or neither between consecutive purchase versions.
WITH live AS (
    SELECT * FROM purchase QUALIFY row_number() OVER (PARTITION BY id ORDER BY _v DESC) = 1
), versions AS (
    SELECT id, _v, deleted FROM live
    UNION ALL
    SELECT DISTINCT ON (h.id, h._v) h.id, h._v, h.deleted FROM purchase_history h ANTI JOIN live l ON l.id = h.id AND l._v = h._v
)
SELECT k.id, k._v,
       CASE WHEN p.deleted IS NULL AND k.deleted IS NOT NULL THEN 'soft_delete'
            WHEN p.deleted IS NOT NULL AND k.deleted IS NULL THEN 'restore' ELSE 'none' END AS transition
FROM versions k JOIN versions p ON p.id = k.id AND p._v = k._v - 1
