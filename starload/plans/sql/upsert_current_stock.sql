-- uses: clean_inventory, lasting_product_ids
SELECT *
FROM (
    SELECT branch_id, product_id, date_id AS as_of_date, stock_level FROM stored_inventory_facts
    UNION ALL
    SELECT branch_id, product_id, run_date, stock_level
    FROM clean_inventory JOIN lasting_product_ids USING (product_name, unit_price)
)
QUALIFY row_number() OVER (PARTITION BY branch_id, product_id ORDER BY as_of_date DESC, stock_level DESC) = 1
