-- Keys of the replacement that the original lacks, with the last weekly load holding them.
WITH o AS (SELECT DISTINCT id1, id2 FROM original_data),
n AS (SELECT id1, id2, count(*) AS nc FROM replacement_data GROUP BY ALL),
s AS (SELECT id1, id2, snapshot_no, count(*) AS c FROM snapshot_series GROUP BY ALL),
last AS (SELECT id1, id2, max(snapshot_no) AS l, arg_max(c, snapshot_no) AS c FROM s GROUP BY ALL)
SELECT n.id1, n.id2, n.nc, last.l, coalesce(last.c, 0)
FROM n LEFT JOIN last ON last.id1 IS NOT DISTINCT FROM n.id1 AND last.id2 IS NOT DISTINCT FROM n.id2
WHERE NOT EXISTS (SELECT 1 FROM o WHERE o.id1 IS NOT DISTINCT FROM n.id1 AND o.id2 IS NOT DISTINCT FROM n.id2)
