-- The twenty keys that gained the most rows.
WITH cnt_old AS (
    SELECT id1 AS k1, id2 AS k2, count(*) AS c FROM original_data GROUP BY id1, id2
),
cnt_new AS (
    SELECT id1 AS k1, id2 AS k2, count(*) AS c FROM replacement_data GROUP BY id1, id2
)
, tally AS (
    SELECT coalesce(a.k1, b.k1) AS k1, coalesce(a.k2, b.k2) AS k2,
           coalesce(a.c, 0) AS oc, coalesce(b.c, 0) AS nc
    FROM cnt_old a FULL OUTER JOIN cnt_new b ON a.k1 IS NOT DISTINCT FROM b.k1 AND a.k2 IS NOT DISTINCT FROM b.k2
)
SELECT CAST(row_number() OVER (ORDER BY nc - oc DESC, k1 ASC NULLS FIRST, k2 ASC NULLS FIRST) AS INTEGER) AS rank,
       k1 AS id1, k2 AS id2, nc - oc AS nc
FROM tally
WHERE nc > oc
ORDER BY nc - oc DESC, k1 ASC NULLS FIRST, k2 ASC NULLS FIRST
LIMIT 20
