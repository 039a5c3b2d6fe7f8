-- The person mirror of a replica 5 seconds behind, seen at 2026-09-01 00:00:00.
WITH c AS (
    SELECT DISTINCT ON (seq) * FROM row_changes
    WHERE database = 'mydb' AND "table" = 'person' AND commit_ts <= TIMESTAMP '2026-09-01 00:00:00' - INTERVAL 5 SECOND
)
SELECT after.* FROM c
QUALIFY row_number() OVER (PARTITION BY coalesce(after.id, before.id) ORDER BY seq DESC) = 1 AND op <> 'delete'
