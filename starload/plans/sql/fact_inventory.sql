-- uses: clean_inventory, dim_product
SELECT run_date AS date_id, branch_id, product_id, stock_level
FROM clean_inventory JOIN dim_product USING (product_name, unit_price)
