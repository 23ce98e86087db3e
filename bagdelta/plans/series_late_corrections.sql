-- Surplus of each load over the one before, as known when the next load began and over all rows, where the two differ.
WITH loads AS (
    SELECT snapshot_no AS s, lag(snapshot_no) OVER w AS p, lead(min(loaded_at)) OVER w AS reported
    FROM snapshot_series GROUP BY snapshot_no WINDOW w AS (ORDER BY snapshot_no)
),
cells AS (
    SELECT s, id1, id2,
           count(*) FILTER (WHERE snapshot_no = s) - count(*) FILTER (WHERE snapshot_no = p) AS final,
           count(*) FILTER (WHERE snapshot_no = s AND loaded_at < reported)
           - count(*) FILTER (WHERE snapshot_no = p AND loaded_at < reported) AS shown
    FROM loads JOIN snapshot_series ON snapshot_no IN (s, p)
    WHERE p IS NOT NULL AND reported IS NOT NULL
    GROUP BY s, id1, id2
)
SELECT s, id1, id2, greatest(shown, 0), greatest(final, 0) FROM cells WHERE greatest(shown, 0) <> greatest(final, 0)
