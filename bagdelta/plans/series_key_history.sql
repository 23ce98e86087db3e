-- Each key's first and last load, number of loads and largest count.
WITH counts AS (SELECT snapshot_no, id1, id2, count(*) AS c FROM snapshot_series GROUP BY ALL)
SELECT id1, id2, min(snapshot_no) AS first_snapshot, max(snapshot_no) AS last_snapshot,
       count(*) AS loads_present, max(c) AS max_rows
FROM counts
GROUP BY id1, id2
