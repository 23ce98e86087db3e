-- Record values whose copy counts differ between the loads.
WITH o AS (SELECT id1, id2, payload, count(*) AS c FROM original_data GROUP BY ALL),
     n AS (SELECT id1, id2, payload, count(*) AS c FROM replacement_data GROUP BY ALL)
SELECT coalesce(o.id1, n.id1) AS id1, coalesce(o.id2, n.id2) AS id2, coalesce(o.payload, n.payload) AS payload,
       coalesce(o.c, 0) AS oc, coalesce(n.c, 0) AS nc
FROM o FULL OUTER JOIN n
  ON o.id1 IS NOT DISTINCT FROM n.id1 AND o.id2 IS NOT DISTINCT FROM n.id2
 AND o.payload IS NOT DISTINCT FROM n.payload
WHERE coalesce(o.c, 0) <> coalesce(n.c, 0)
