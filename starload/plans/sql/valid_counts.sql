-- uses: inventory_cells
SELECT file_id, row_no, run_date, branch_id, product_name, price AS unit_price, coalesce(quantity, 0) AS stock_level
FROM inventory_cells
WHERE description IS NOT NULL AND qty_out_stock IS NOT NULL AND price > 0 AND coalesce(quantity, 0) >= 0
