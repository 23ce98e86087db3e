-- Surplus per key over all rows and over different rows, where the two differ.
WITH raw AS (
    SELECT id1, id2, 1 AS d FROM replacement_data UNION ALL SELECT id1, id2, -1 FROM original_data
),
once AS (
    SELECT id1, id2, 1 AS d FROM (SELECT DISTINCT * FROM replacement_data)
    UNION ALL SELECT id1, id2, -1 FROM (SELECT DISTINCT * FROM original_data)
),
r AS (SELECT id1, id2, greatest(sum(d), 0) AS nc FROM raw GROUP BY id1, id2),
t AS (SELECT id1, id2, greatest(sum(d), 0) AS nc FROM once GROUP BY id1, id2)
SELECT r.id1, r.id2, r.nc, t.nc
FROM r JOIN t ON t.id1 IS NOT DISTINCT FROM r.id1 AND t.id2 IS NOT DISTINCT FROM r.id2 WHERE r.nc <> t.nc
