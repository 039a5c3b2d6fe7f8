-- The person table as it stood at 2025-01-01 00:00:00: per id, the highest version updated by then.
WITH live AS (
    SELECT *, 0 AS src FROM person QUALIFY row_number() OVER (PARTITION BY id ORDER BY _v DESC) = 1
), versions AS (
    SELECT * FROM live
    UNION ALL
    SELECT DISTINCT ON (h.id, h._v) h.*, 1 FROM person_history h ANTI JOIN live l ON l.id = h.id AND l._v = h._v
)
SELECT * EXCLUDE (src) FROM versions WHERE updated <= TIMESTAMP '2025-01-01 00:00:00'
QUALIFY row_number() OVER (PARTITION BY id ORDER BY _v DESC) = 1
