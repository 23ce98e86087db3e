-- One row of key and row counts for the comparison.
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
SELECT count(*) FILTER (WHERE oc = 0 AND nc > 0) AS new_keys,
       count(*) FILTER (WHERE nc > 0 AND nc <> oc) AS changed_keys,
       count(*) FILTER (WHERE nc > oc) AS surplus_keys,
       CAST(coalesce(sum(nc - oc) FILTER (WHERE nc > oc), 0) AS BIGINT) AS surplus_rows,
       count(*) FILTER (WHERE oc > 0 AND nc = 0) AS lost_keys,
       CAST(coalesce(sum(greatest(oc - nc, 0)), 0) AS BIGINT) AS lost_rows
FROM tally
