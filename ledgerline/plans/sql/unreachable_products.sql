-- Products whose parent chain loops or ends at a missing product: walk up from every product with a visited list.
WITH RECURSIVE product_now AS (
    SELECT * FROM product QUALIFY row_number() OVER (PARTITION BY id ORDER BY _v DESC) = 1
), walk(start, cur, visited, status) AS (
    SELECT id, id, [id], CAST(NULL AS VARCHAR) FROM product_now
    UNION ALL
    SELECT w.start, n.parent_id, list_append(w.visited, n.parent_id),
           CASE WHEN n.parent_id IS NULL THEN 'root'
                WHEN x.id IS NULL THEN 'missing_parent'
                WHEN list_contains(w.visited, n.parent_id) THEN 'cycle' END
    FROM walk w JOIN product_now n ON n.id = w.cur LEFT JOIN product_now x ON x.id = n.parent_id
    WHERE w.status IS NULL
)
SELECT w.start AS product_id, p.name, w.status AS reason
FROM walk w JOIN product_now p ON p.id = w.start
WHERE w.status IN ('cycle', 'missing_parent')
