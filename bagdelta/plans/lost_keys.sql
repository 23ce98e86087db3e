-- Keys of the original with no row in the replacement.
WITH cnt_old AS (
    SELECT id1 AS k1, id2 AS k2, count(*) AS c FROM original_data GROUP BY id1, id2
),
cnt_new AS (
    SELECT id1 AS k1, id2 AS k2, count(*) AS c FROM replacement_data GROUP BY id1, id2
)
SELECT a.k1 AS id1, a.k2 AS id2, a.c AS oc
FROM cnt_old a
WHERE NOT EXISTS (SELECT 1 FROM cnt_new b WHERE a.k1 IS NOT DISTINCT FROM b.k1 AND a.k2 IS NOT DISTINCT FROM b.k2)
