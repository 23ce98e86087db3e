-- Documents from the replacement where it has no line with fewer rows, the others from the original.
WITH lines AS (
    SELECT id1, id2, sum(d) AS d
    FROM (SELECT id1, id2, 1 AS d FROM replacement_data UNION ALL SELECT id1, id2, -1 FROM original_data) GROUP BY id1, id2
),
docs AS (SELECT id1, min(d) >= 0 AS complete FROM lines GROUP BY id1)
SELECT n.*, 'replacement' FROM replacement_data n JOIN docs ON docs.id1 IS NOT DISTINCT FROM n.id1 WHERE complete
UNION ALL
SELECT o.*, 'original' FROM original_data o JOIN docs ON docs.id1 IS NOT DISTINCT FROM o.id1 WHERE NOT complete
