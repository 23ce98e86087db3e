-- Both loads numbered 1, 2, ... in order of arrival.
SELECT 'original' AS side,
       row_number() OVER (ORDER BY loaded_at, feed_row, id1 NULLS FIRST, id2 NULLS FIRST) AS id, id1, id2
FROM original_data
UNION ALL
SELECT 'replacement',
       row_number() OVER (ORDER BY loaded_at, feed_row, id1 NULLS FIRST, id2 NULLS FIRST), id1, id2
FROM replacement_data
