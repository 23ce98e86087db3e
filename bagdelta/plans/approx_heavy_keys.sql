-- Keys holding at least 1% of the replacement's rows, with their share.
SELECT id1, id2, count(*) / (SELECT count(*) FROM replacement_data) AS est_share
FROM replacement_data
GROUP BY id1, id2
HAVING count(*) / (SELECT count(*) FROM replacement_data) >= 0.01
