-- Rows per key in each load.
SELECT 'old' AS side, id1, id2, count(*) AS cnt FROM original_data GROUP BY id1, id2
UNION ALL
SELECT 'new', id1, id2, count(*) FROM replacement_data GROUP BY id1, id2
