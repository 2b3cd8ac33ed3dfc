-- uses: stock_levels
WITH snapshots AS (
    SELECT branch_id, snapshot_no, date_id, lag(date_id) OVER (PARTITION BY branch_id ORDER BY date_id) AS previous_date
    FROM (SELECT DISTINCT branch_id, snapshot_no, date_id FROM stock_levels)
),
compared AS (
    FROM (SELECT branch_id, product_id, snapshot_no, stock_level FROM stock_levels)
    FULL JOIN (SELECT branch_id, product_id, snapshot_no + 1 AS snapshot_no, stock_level AS previous_level FROM stock_levels)
        USING (branch_id, product_id, snapshot_no)
)
SELECT branch_id, product_id, date_id, previous_date, previous_level, stock_level,
       CASE WHEN previous_level IS NULL THEN 'added' WHEN stock_level IS NULL THEN 'removed'
            WHEN stock_level > previous_level THEN 'up' ELSE 'down' END AS movement
FROM compared JOIN snapshots USING (branch_id, snapshot_no)
WHERE snapshot_no > 1 AND stock_level IS DISTINCT FROM previous_level
