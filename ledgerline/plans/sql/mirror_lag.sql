-- Positions and pending changes of an immediate and a 5-second-delayed mirror at 2026-09-01 00:00:00.
WITH c AS (SELECT DISTINCT ON (seq) seq, commit_ts FROM row_changes WHERE database = 'mydb'),
m AS (SELECT * FROM (VALUES ('replica1', 0), ('replica2', 5)) v(mirror, delay_seconds)),
pos AS (
    SELECT m.mirror, m.delay_seconds,
           (SELECT max(seq) FROM c WHERE commit_ts <= TIMESTAMP '2026-09-01 00:00:00' - to_seconds(m.delay_seconds)) AS applied_seq,
           (SELECT max(seq) FROM c WHERE commit_ts <= TIMESTAMP '2026-09-01 00:00:00') AS head_seq
    FROM m
)
SELECT p.mirror, p.delay_seconds::BIGINT AS delay_seconds, p.applied_seq, p.head_seq,
       (SELECT count(*) FROM c WHERE c.seq > coalesce(p.applied_seq, -1) AND c.seq <= p.head_seq) AS pending,
       (SELECT date_diff('second', min(commit_ts), TIMESTAMP '2026-09-01 00:00:00') FROM c
         WHERE c.seq > coalesce(p.applied_seq, -1) AND c.seq <= p.head_seq) AS oldest_pending_age_seconds
FROM pos p
