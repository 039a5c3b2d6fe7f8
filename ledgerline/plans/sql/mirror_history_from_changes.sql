-- The person history mirror: per (id, _v), the change with the highest seq decides.
WITH c AS (
    SELECT DISTINCT ON (seq) * FROM row_changes WHERE database = 'mydb' AND "table" = '_person'
)
SELECT after.* FROM c
QUALIFY row_number() OVER (PARTITION BY coalesce(after.id, before.id), coalesce(after._v, before._v)
                           ORDER BY seq DESC) = 1 AND op <> 'delete'
