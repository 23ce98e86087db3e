-- Different rows of each load; those that share a feed number are not accepted.
WITH rows AS (
    SELECT DISTINCT 'original' AS side, * FROM original_data UNION ALL SELECT DISTINCT 'replacement', * FROM replacement_data
)
SELECT *, count(*) OVER (PARTITION BY side, feed_row) = 1 FROM rows
