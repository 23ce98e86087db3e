-- Per new key, which NULL policy reports it as new.
WITH cnt_old AS (
    SELECT id1 AS k1, id2 AS k2, count(*) AS c FROM original_data GROUP BY id1, id2
),
cnt_new AS (
    SELECT id1 AS k1, id2 AS k2, count(*) AS c FROM replacement_data GROUP BY id1, id2
)
SELECT b.k1 AS id1, b.k2 AS id2,
       NOT EXISTS (SELECT 1 FROM cnt_old a WHERE a.k1 = b.k1 AND a.k2 = b.k2) AS strict,
       NOT EXISTS (SELECT 1 FROM cnt_old a WHERE a.k1 IS NOT DISTINCT FROM b.k1 AND a.k2 IS NOT DISTINCT FROM b.k2) AS safe,
       NOT EXISTS (SELECT 1 FROM cnt_old a WHERE coalesce(a.k1, 0) = coalesce(b.k1, 0) AND coalesce(a.k2, 0) = coalesce(b.k2, 0)) AS sentinel
FROM cnt_new b
WHERE NOT EXISTS (SELECT 1 FROM cnt_old a WHERE a.k1 = b.k1 AND a.k2 = b.k2)
