-- One row per key and longest run of successive loads in which it has the same row count.
WITH loads AS (
    SELECT snapshot_no, row_number() OVER (ORDER BY snapshot_no) AS load_no FROM (SELECT DISTINCT snapshot_no FROM snapshot_series)
),
counts AS (
    SELECT id1, id2, snapshot_no, load_no, count(*) AS nc FROM snapshot_series JOIN loads USING (snapshot_no) GROUP BY ALL
),
runs AS (
    SELECT *, load_no - row_number() OVER (PARTITION BY id1, id2, nc ORDER BY load_no) AS run FROM counts
)
SELECT id1, id2, nc, min(snapshot_no), max(snapshot_no), max(load_no) = (SELECT max(load_no) FROM loads)
FROM runs GROUP BY id1, id2, nc, run
