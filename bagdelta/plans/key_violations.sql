-- Keys of each load that would break a primary key.
SELECT side, id1, id2, count(*) AS cnt
FROM (SELECT 'original' AS side, id1, id2 FROM original_data
      UNION ALL SELECT 'replacement', id1, id2 FROM replacement_data)
GROUP BY side, id1, id2
HAVING count(*) > 1 OR id1 IS NULL OR id2 IS NULL
