-- Rows moved between lines of a document, added and removed.
WITH lines AS (
    SELECT id1, id2, sum(d) AS d
    FROM (SELECT id1, id2, 1 AS d FROM replacement_data UNION ALL SELECT id1, id2, -1 FROM original_data) GROUP BY id1, id2
),
docs AS (SELECT id1, sum(greatest(d, 0)) AS gained, sum(greatest(-d, 0)) AS dropped FROM lines GROUP BY id1)
SELECT id1, least(gained, dropped), gained - least(gained, dropped), dropped - least(gained, dropped)
FROM docs WHERE gained + dropped > 0
