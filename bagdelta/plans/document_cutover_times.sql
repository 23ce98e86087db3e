-- Per document, the latest moment at which one of its lines got as many replacement rows as it has in the original.
WITH o AS (SELECT id1, id2, count(*) AS oc FROM original_data GROUP BY ALL),
n AS (SELECT *, row_number() OVER (PARTITION BY id1, id2 ORDER BY loaded_at) AS r FROM replacement_data)
SELECT o.id1, sum(oc), CASE WHEN count(loaded_at) = count(*) THEN max(loaded_at) END
FROM o LEFT JOIN n ON n.id1 IS NOT DISTINCT FROM o.id1 AND n.id2 IS NOT DISTINCT FROM o.id2 AND n.r = o.oc
GROUP BY o.id1
