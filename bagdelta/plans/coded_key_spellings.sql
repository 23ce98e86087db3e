-- Text keys written in more than one way across the loads, once text is NFC-normalised, trimmed of spaces and lower-cased.
WITH both_sides AS (
    SELECT acct_code, site, seq, 1 AS o, 0 AS n FROM original_coded
    UNION ALL
    SELECT acct_code, site, seq, 0, 1 FROM replacement_coded
),
exact AS (
    SELECT acct_code, site, seq, sum(o) AS oc, sum(n) AS nc FROM both_sides GROUP BY ALL
)
SELECT lower(trim(nfc_normalize(acct_code))) AS acct_code, lower(trim(nfc_normalize(site))) AS site, seq,
       CAST(count(*) AS BIGINT) AS spellings,
       CAST(count(*) FILTER (WHERE oc > 0) AS BIGINT) AS old_spellings,
       CAST(count(*) FILTER (WHERE nc > 0) AS BIGINT) AS new_spellings,
       CAST(sum(oc) AS BIGINT) AS old_rows,
       CAST(sum(nc) AS BIGINT) AS new_rows
FROM exact
GROUP BY 1, 2, 3
HAVING count(*) > 1
