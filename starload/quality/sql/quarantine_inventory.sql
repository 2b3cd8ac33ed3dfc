-- uses: inventory_cells, clean_inventory
SELECT *, reason <> 'quantity_zeroed' AS dropped
FROM (
    SELECT file_id, row_no, cells.branch_id,
           CASE WHEN coalesce(description, unit_cost, qty_out_stock) IS NULL THEN 'blank'
                WHEN description IS NULL OR unit_cost IS NULL OR qty_out_stock IS NULL THEN 'missing_field'
                WHEN price IS NULL THEN 'bad_cost'
                WHEN price <= 0 THEN 'cost_not_positive'
                WHEN quantity < 0 THEN 'negative_stock'
                WHEN kept.file_id IS NULL THEN 'duplicate'
                WHEN quantity IS NULL THEN 'quantity_zeroed'
           END AS reason
    FROM inventory_cells AS cells LEFT JOIN clean_inventory AS kept USING (file_id, row_no)
)
WHERE reason IS NOT NULL
