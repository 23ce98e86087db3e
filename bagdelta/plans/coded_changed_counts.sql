-- Text keys whose row count changed.
WITH cnt_old AS (
    SELECT acct_code AS a1, site AS a2, seq AS a3, count(*) AS c FROM original_coded GROUP BY ALL
),
cnt_new AS (
    SELECT acct_code AS a1, site AS a2, seq AS a3, count(*) AS c FROM replacement_coded GROUP BY ALL
)
SELECT b.a1 AS acct_code, b.a2 AS site, b.a3 AS seq, b.c AS nc
FROM cnt_new b LEFT JOIN cnt_old a ON a.a1 IS NOT DISTINCT FROM b.a1 AND a.a2 IS NOT DISTINCT FROM b.a2 AND a.a3 IS NOT DISTINCT FROM b.a3
WHERE b.c <> coalesce(a.c, 0)
