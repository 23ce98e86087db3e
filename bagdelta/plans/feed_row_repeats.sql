-- Feed row numbers delivered more than once, per raw table.
SELECT source, feed_row, count(*) AS cnt
FROM (SELECT 'original_data' AS source, feed_row FROM original_data
      UNION ALL SELECT 'replacement_data', feed_row FROM replacement_data
      UNION ALL SELECT 'original_coded', feed_row FROM original_coded
      UNION ALL SELECT 'replacement_coded', feed_row FROM replacement_coded
      UNION ALL SELECT 'snapshot_series', feed_row FROM snapshot_series)
GROUP BY source, feed_row
HAVING count(*) > 1
