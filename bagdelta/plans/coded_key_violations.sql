-- Text keys of each load holding a NULL or more than one row.
SELECT side, acct_code, site, seq, count(*) AS cnt
FROM (SELECT 'original' AS side, acct_code, site, seq FROM original_coded
      UNION ALL SELECT 'replacement', acct_code, site, seq FROM replacement_coded)
GROUP BY side, acct_code, site, seq
HAVING count(*) > 1 OR acct_code IS NULL OR site IS NULL OR seq IS NULL
