-- The exact counts that approx_frequent_bad_cells estimates.
-- uses: expense_cells, inventory_cells
SELECT column_name, cell_text, count(*) AS true_count, sum(count(*)) OVER (PARTITION BY column_name)::BIGINT AS n_bad
FROM (
    SELECT 'transaction_date' AS column_name, transaction_date AS cell_text FROM expense_cells WHERE transaction_ts IS NULL
    UNION ALL SELECT 'payment', payment FROM expense_cells WHERE amount IS NULL
    UNION ALL SELECT 'unit_cost', unit_cost FROM inventory_cells WHERE price IS NULL
    UNION ALL SELECT 'qty_out_stock', qty_out_stock FROM inventory_cells WHERE quantity IS NULL
)
WHERE cell_text IS NOT NULL
GROUP BY column_name, cell_text
