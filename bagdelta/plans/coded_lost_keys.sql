-- Text keys of the original with no row in the replacement.
WITH cnt_old AS (
    SELECT acct_code AS a1, site AS a2, seq AS a3, count(*) AS c FROM original_coded GROUP BY ALL
),
cnt_new AS (
    SELECT acct_code AS a1, site AS a2, seq AS a3, count(*) AS c FROM replacement_coded GROUP BY ALL
)
SELECT a.a1 AS acct_code, a.a2 AS site, a.a3 AS seq, a.c AS oc
FROM cnt_old a
WHERE NOT EXISTS (SELECT 1 FROM cnt_new b WHERE a.a1 IS NOT DISTINCT FROM b.a1 AND a.a2 IS NOT DISTINCT FROM b.a2 AND a.a3 IS NOT DISTINCT FROM b.a3)
