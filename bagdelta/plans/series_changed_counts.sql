-- Per load, keys whose count differs from the previous load.
WITH loads AS (
    SELECT snapshot_no, lag(snapshot_no) OVER (ORDER BY snapshot_no) AS prev_no
    FROM (SELECT DISTINCT snapshot_no FROM snapshot_series)
),
counts AS (
    SELECT snapshot_no, id1, id2, count(*) AS c FROM snapshot_series GROUP BY ALL
),
cur AS (
    SELECT l.snapshot_no, c.id1, c.id2, c.c FROM counts c JOIN loads l USING (snapshot_no) WHERE l.prev_no IS NOT NULL
),
prv AS (
    SELECT l.snapshot_no, c.id1, c.id2, c.c FROM counts c JOIN loads l ON c.snapshot_no = l.prev_no
),
pairs AS (
    SELECT coalesce(cur.snapshot_no, prv.snapshot_no) AS snapshot_no,
           coalesce(cur.id1, prv.id1) AS id1, coalesce(cur.id2, prv.id2) AS id2,
           coalesce(cur.c, 0) AS cur, coalesce(prv.c, 0) AS prev
    FROM cur FULL OUTER JOIN prv
      ON cur.snapshot_no = prv.snapshot_no
     AND cur.id1 IS NOT DISTINCT FROM prv.id1 AND cur.id2 IS NOT DISTINCT FROM prv.id2
)
SELECT snapshot_no, id1, id2, cur AS nc FROM pairs WHERE cur > 0 AND cur <> prev
