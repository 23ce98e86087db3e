-- Record values of the text-keyed pair whose copy counts differ.
WITH o AS (SELECT acct_code, site, seq, amount_cents, count(*) AS c FROM original_coded GROUP BY ALL),
     n AS (SELECT acct_code, site, seq, amount_cents, count(*) AS c FROM replacement_coded GROUP BY ALL)
SELECT coalesce(o.acct_code, n.acct_code) AS acct_code, coalesce(o.site, n.site) AS site,
       coalesce(o.seq, n.seq) AS seq, coalesce(o.amount_cents, n.amount_cents) AS amount_cents,
       coalesce(o.c, 0) AS oc, coalesce(n.c, 0) AS nc
FROM o FULL OUTER JOIN n
  ON o.acct_code IS NOT DISTINCT FROM n.acct_code AND o.site IS NOT DISTINCT FROM n.site
 AND o.seq IS NOT DISTINCT FROM n.seq AND o.amount_cents IS NOT DISTINCT FROM n.amount_cents
WHERE coalesce(o.c, 0) <> coalesce(n.c, 0)
