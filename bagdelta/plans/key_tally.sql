-- Every key of either load with both counts and its change status.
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
SELECT k1 AS id1, k2 AS id2, oc, nc,
       CASE WHEN oc = 0 THEN 'new' WHEN nc = 0 THEN 'lost' WHEN nc > oc THEN 'grew'
            WHEN nc < oc THEN 'fell' ELSE 'same' END AS status
FROM tally
