-- Changes of the source database past position 0, one row per seq.
SELECT DISTINCT ON (seq) * FROM row_changes WHERE database = 'mydb' AND seq > 0
