-- The replacement in the original's key spelling.
WITH o AS (
    SELECT DISTINCT acct_code, site, seq, coalesce(lower(trim(nfc_normalize(acct_code), ' ')), '') AS a,
           coalesce(lower(trim(nfc_normalize(site), ' ')), '') AS b, coalesce(seq, 0) AS c
    FROM original_coded
),
alike AS (SELECT a, b, c, count(*) AS n, first({'x': acct_code, 'y': site, 'z': seq}) AS k FROM o GROUP BY a, b, c),
m AS (
    SELECT r.*, k, CASE
        WHEN EXISTS (SELECT 1 FROM o WHERE o.acct_code IS NOT DISTINCT FROM r.acct_code
                     AND o.site IS NOT DISTINCT FROM r.site AND o.seq IS NOT DISTINCT FROM r.seq) THEN 'exact'
        WHEN n = 1 THEN 'restyled' WHEN n > 1 THEN 'ambiguous' ELSE 'new' END AS match
    FROM replacement_coded r LEFT JOIN alike
      ON a = coalesce(lower(trim(nfc_normalize(r.acct_code), ' ')), '')
     AND b = coalesce(lower(trim(nfc_normalize(r.site), ' ')), '') AND c = coalesce(r.seq, 0)
)
SELECT feed_row, CASE match WHEN 'restyled' THEN k.x ELSE acct_code END, CASE match WHEN 'restyled' THEN k.y ELSE site END,
       CASE match WHEN 'restyled' THEN k.z ELSE seq END, amount_cents, loaded_at, match
FROM m
