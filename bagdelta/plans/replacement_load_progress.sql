-- Rows of the original that the replacement covers after each batch.
WITH o AS (SELECT id1, id2, count(*) AS oc FROM original_data GROUP BY ALL),
b AS (SELECT DISTINCT batch_no FROM replacement_data),
r AS (
    SELECT b.batch_no, id1, id2, count(*) AS r FROM b JOIN replacement_data n ON n.batch_no <= b.batch_no GROUP BY ALL
),
sums AS (
    SELECT batch_no, sum(r) AS rows, sum(least(r, coalesce(oc, 0))) AS covered
    FROM r LEFT JOIN o ON o.id1 IS NOT DISTINCT FROM r.id1 AND o.id2 IS NOT DISTINCT FROM r.id2 GROUP BY batch_no
)
SELECT batch_no, rows, covered, (SELECT count(*) FROM original_data) - covered, rows - covered FROM sums
