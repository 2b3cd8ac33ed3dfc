-- uses: stock_levels
WITH spells AS (
    SELECT branch_id, product_id, min(date_id) AS first_date, max(date_id) AS last_date, count(*) AS n_snapshots,
           max(snapshot_no) + 1 AS snapshot_no
    FROM (
        SELECT *, snapshot_no - row_number() OVER (PARTITION BY branch_id, product_id ORDER BY date_id) AS spell
        FROM stock_levels
        WHERE stock_level = 0
    )
    GROUP BY branch_id, product_id, spell
)
SELECT branch_id, product_id, first_date, last_date, n_snapshots, date_id AS restocked_on
FROM spells LEFT JOIN stock_levels USING (branch_id, product_id, snapshot_no)
