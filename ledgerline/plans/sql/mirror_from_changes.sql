-- The person mirror: per id, the change with the highest seq decides.
WITH c AS (
    SELECT DISTINCT ON (seq) * FROM row_changes WHERE database = 'mydb' AND "table" = 'person'
)
SELECT after.* FROM c
QUALIFY row_number() OVER (PARTITION BY coalesce(after.id, before.id) ORDER BY seq DESC) = 1 AND op <> 'delete'
