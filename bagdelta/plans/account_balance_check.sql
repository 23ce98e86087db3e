-- Accounts whose entries or totals differ between the loads, each different row counted once.
WITH entries AS (
    SELECT coalesce(lower(trim(nfc_normalize(acct_code), ' ')), '') AS account, amount_cents, 1 AS o, 0 AS n
    FROM (SELECT DISTINCT * FROM original_coded)
    UNION ALL
    SELECT coalesce(lower(trim(nfc_normalize(acct_code), ' ')), ''), amount_cents, 0, 1
    FROM (SELECT DISTINCT * FROM replacement_coded)
)
SELECT account, sum(o) AS oe, sum(n) AS ne, coalesce(sum(amount_cents * o), 0) AS oa, coalesce(sum(amount_cents * n), 0) AS na
FROM entries GROUP BY account HAVING oe <> ne OR oa <> na
