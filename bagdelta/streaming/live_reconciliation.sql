-- Keys whose counts differ in the end, and the last moment before which they were equal.
WITH events AS (
    SELECT id1, id2, loaded_at, sum(o) AS o, sum(n) AS n
    FROM (SELECT id1, id2, loaded_at, 1 AS o, 0 AS n FROM original_data
          UNION ALL SELECT id1, id2, loaded_at, 0, 1 FROM replacement_data)
    GROUP BY id1, id2, loaded_at
),
running AS (
    SELECT *, coalesce(sum(n - o) OVER (
        PARTITION BY id1, id2 ORDER BY loaded_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
    FROM events
)
SELECT id1, id2, sum(o) AS oc, sum(n) AS nc, max(loaded_at) FILTER (WHERE before = 0)
FROM running GROUP BY id1, id2 HAVING oc <> nc
