-- One row per load of the series: rows, keys, NULL-key rows, late rows and rows lost since the previous load.
WITH loads AS (
    SELECT snapshot_no, min(loaded_at) AS first_at FROM snapshot_series GROUP BY snapshot_no
),
nexts AS (
    SELECT snapshot_no, lag(snapshot_no) OVER (ORDER BY snapshot_no) AS prev_no,
           lead(first_at) OVER (ORDER BY snapshot_no) AS next_first
    FROM loads
),
counts AS (
    SELECT snapshot_no, id1, id2, count(*) AS c FROM snapshot_series GROUP BY ALL
),
lost AS (
    SELECT n.snapshot_no,
           CAST(sum(greatest(p.c - coalesce(cur.c, 0), 0)) AS BIGINT) AS rows_lost
    FROM nexts n
    JOIN counts p ON p.snapshot_no = n.prev_no
    LEFT JOIN counts cur ON cur.snapshot_no = n.snapshot_no
         AND cur.id1 IS NOT DISTINCT FROM p.id1 AND cur.id2 IS NOT DISTINCT FROM p.id2
    GROUP BY n.snapshot_no
),
per_load AS (
    SELECT s.snapshot_no, count(*) AS rows, count(DISTINCT (s.id1, s.id2)) AS keys,
           count(*) FILTER (WHERE s.id1 IS NULL OR s.id2 IS NULL) AS null_key_rows,
           count(*) FILTER (WHERE s.loaded_at > n.next_first) AS late_rows
    FROM snapshot_series s JOIN nexts n USING (snapshot_no)
    GROUP BY s.snapshot_no
)
SELECT p.snapshot_no, p.rows, p.keys, p.null_key_rows, p.late_rows,
       CASE WHEN n.prev_no IS NULL THEN NULL ELSE coalesce(l.rows_lost, 0) END AS rows_lost
FROM per_load p JOIN nexts n USING (snapshot_no) LEFT JOIN lost l USING (snapshot_no)
