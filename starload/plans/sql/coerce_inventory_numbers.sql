-- uses: inventory_cells
SELECT file_id, row_no, coalesce(price, 0) AS unit_price, coalesce(quantity, 0) AS stock_level,
       price IS NOT NULL AS cost_is_number, quantity IS NOT NULL AS qty_is_number
FROM inventory_cells
