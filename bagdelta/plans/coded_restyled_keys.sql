-- New text keys that equal an original key once text is NFC-normalised, trimmed of spaces and lower-cased.
WITH cnt_old AS (
    SELECT acct_code AS a1, site AS a2, seq AS a3 FROM original_coded GROUP BY ALL
),
cnt_new AS (
    SELECT acct_code AS a1, site AS a2, seq AS a3, count(*) AS c FROM replacement_coded GROUP BY ALL
),
fresh AS (
    SELECT b.* FROM cnt_new b
    WHERE NOT EXISTS (SELECT 1 FROM cnt_old a
                      WHERE a.a1 IS NOT DISTINCT FROM b.a1 AND a.a2 IS NOT DISTINCT FROM b.a2
                        AND a.a3 IS NOT DISTINCT FROM b.a3)
)
SELECT f.a1 AS acct_code, f.a2 AS site, f.a3 AS seq, f.c AS nc
FROM fresh f
WHERE EXISTS (
    SELECT 1 FROM cnt_old a
    WHERE lower(trim(nfc_normalize(a.a1))) IS NOT DISTINCT FROM lower(trim(nfc_normalize(f.a1)))
      AND lower(trim(nfc_normalize(a.a2))) IS NOT DISTINCT FROM lower(trim(nfc_normalize(f.a2)))
      AND a.a3 IS NOT DISTINCT FROM f.a3
)
