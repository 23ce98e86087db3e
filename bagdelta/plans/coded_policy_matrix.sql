-- Per new text key, which NULL policy reports it as new.
WITH cnt_old AS (
    SELECT acct_code AS a1, site AS a2, seq AS a3, count(*) AS c FROM original_coded GROUP BY ALL
),
cnt_new AS (
    SELECT acct_code AS a1, site AS a2, seq AS a3, count(*) AS c FROM replacement_coded GROUP BY ALL
)
SELECT b.a1 AS acct_code, b.a2 AS site, b.a3 AS seq,
       NOT EXISTS (SELECT 1 FROM cnt_old a WHERE a.a1 = b.a1 AND a.a2 = b.a2 AND a.a3 = b.a3) AS strict,
       NOT EXISTS (SELECT 1 FROM cnt_old a WHERE a.a1 IS NOT DISTINCT FROM b.a1 AND a.a2 IS NOT DISTINCT FROM b.a2
                   AND a.a3 IS NOT DISTINCT FROM b.a3) AS safe,
       NOT EXISTS (SELECT 1 FROM cnt_old a WHERE coalesce(a.a1, '') = coalesce(b.a1, '') AND coalesce(a.a2, '') = coalesce(b.a2, '')
                   AND coalesce(a.a3, 0) = coalesce(b.a3, 0)) AS sentinel
FROM cnt_new b
WHERE NOT EXISTS (SELECT 1 FROM cnt_old a WHERE a.a1 = b.a1 AND a.a2 = b.a2 AND a.a3 = b.a3)
