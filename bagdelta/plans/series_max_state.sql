-- Final rows per key of an append-only table fed each load's surplus.
WITH counts AS (SELECT snapshot_no, id1, id2, count(*) AS c FROM snapshot_series GROUP BY ALL),
steps AS (
    SELECT id1, id2, c,
           coalesce(max(c) OVER (PARTITION BY id1, id2 ORDER BY snapshot_no
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS held
    FROM counts
)
SELECT id1, id2, max(c) AS final_rows, count(*) FILTER (WHERE c > held) AS growth_steps
FROM steps
GROUP BY id1, id2
