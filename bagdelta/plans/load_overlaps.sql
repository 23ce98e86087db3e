-- Rows per key that every two loads share, and those that only one of them has.
WITH rows AS (
    SELECT 'original' AS l, id1, id2 FROM original_data UNION ALL SELECT 'replacement', id1, id2 FROM replacement_data
    UNION ALL SELECT 'series_' || snapshot_no, id1, id2 FROM snapshot_series
),
sizes AS (SELECT l, count(*) AS n FROM rows GROUP BY l),
counts AS (SELECT l, id1, id2, count(*) AS c FROM rows GROUP BY l, id1, id2),
shared AS (
    SELECT a.l AS a, b.l AS b, sum(least(a.c, b.c)) AS s
    FROM counts a JOIN counts b ON a.l < b.l AND a.id1 IS NOT DISTINCT FROM b.id1 AND a.id2 IS NOT DISTINCT FROM b.id2
    GROUP BY a.l, b.l
)
SELECT x.l, y.l, coalesce(s, 0), x.n - coalesce(s, 0), y.n - coalesce(s, 0)
FROM sizes x JOIN sizes y ON x.l < y.l LEFT JOIN shared ON a = x.l AND b = y.l
