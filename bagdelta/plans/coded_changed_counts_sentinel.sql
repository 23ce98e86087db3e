-- Changed counts of text keys when NULL equals the blank of its column.
WITH both_sides AS (
    SELECT acct_code, site, seq, 1 AS o, 0 AS n FROM original_coded
    UNION ALL
    SELECT acct_code, site, seq, 0, 1 FROM replacement_coded
),
merged AS (
    SELECT max(acct_code) AS acct_code, max(site) AS site, max(seq) AS seq,
           CAST(sum(o) AS BIGINT) AS oc, CAST(sum(n) AS BIGINT) AS nc
    FROM both_sides
    GROUP BY coalesce(acct_code, ''), coalesce(site, ''), coalesce(seq, 0)
)
SELECT acct_code, site, seq, nc FROM merged WHERE nc > 0 AND nc <> oc
