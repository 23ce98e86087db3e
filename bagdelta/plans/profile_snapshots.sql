-- Sizes, lost rows, NULL and blank rows, and the data regime of the pair.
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
, figures AS (
    SELECT
        (SELECT count(*) FROM original_data) AS old_rows,
        (SELECT count(*) FROM replacement_data) AS new_rows,
        (SELECT CAST(coalesce(sum(greatest(oc - nc, 0)), 0) AS BIGINT) FROM tally) AS rows_lost,
        (SELECT count(*) FROM original_data WHERE id1 IS NULL OR id2 IS NULL) AS old_null_rows,
        (SELECT count(*) FROM replacement_data WHERE id1 IS NULL OR id2 IS NULL) AS new_null_rows,
        (SELECT count(*) FROM original_data WHERE coalesce(id1, 0) = 0 OR coalesce(id2, 0) = 0) AS old_blank_rows,
        (SELECT count(*) FROM replacement_data WHERE coalesce(id1, 0) = 0 OR coalesce(id2, 0) = 0) AS new_blank_rows
)
SELECT *, CASE WHEN rows_lost > 0 THEN 'drift'
               WHEN old_null_rows + new_null_rows > 0 THEN 'nullable' ELSE 'clean' END AS regime
FROM figures
