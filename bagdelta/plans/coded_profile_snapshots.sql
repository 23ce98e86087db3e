-- Sizes, lost rows, NULL and blank rows, and the regime of the text-keyed pair.
WITH cnt_old AS (
    SELECT acct_code AS a1, site AS a2, seq AS a3, count(*) AS c FROM original_coded GROUP BY ALL
),
cnt_new AS (
    SELECT acct_code AS a1, site AS a2, seq AS a3, count(*) AS c FROM replacement_coded GROUP BY ALL
)
, tally AS (
    SELECT coalesce(a.c, 0) AS oc, coalesce(b.c, 0) AS nc
    FROM cnt_old a FULL OUTER JOIN cnt_new b ON a.a1 IS NOT DISTINCT FROM b.a1 AND a.a2 IS NOT DISTINCT FROM b.a2 AND a.a3 IS NOT DISTINCT FROM b.a3
),
figures AS (
    SELECT
        (SELECT count(*) FROM original_coded) AS old_rows,
        (SELECT count(*) FROM replacement_coded) AS new_rows,
        (SELECT CAST(coalesce(sum(greatest(oc - nc, 0)), 0) AS BIGINT) FROM tally) AS rows_lost,
        (SELECT count(*) FROM original_coded WHERE acct_code IS NULL OR site IS NULL OR seq IS NULL) AS old_null_rows,
        (SELECT count(*) FROM replacement_coded WHERE acct_code IS NULL OR site IS NULL OR seq IS NULL) AS new_null_rows,
        (SELECT count(*) FROM original_coded
          WHERE coalesce(acct_code, '') = '' OR coalesce(site, '') = '' OR coalesce(seq, 0) = 0) AS old_blank_rows,
        (SELECT count(*) FROM replacement_coded
          WHERE coalesce(acct_code, '') = '' OR coalesce(site, '') = '' OR coalesce(seq, 0) = 0) AS new_blank_rows
)
SELECT *, CASE WHEN rows_lost > 0 THEN 'drift'
               WHEN old_null_rows + new_null_rows > 0 THEN 'nullable' ELSE 'clean' END AS regime
FROM figures
