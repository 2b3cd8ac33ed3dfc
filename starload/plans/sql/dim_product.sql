-- uses: clean_inventory
SELECT row_number() OVER (ORDER BY min((run_date, file_id, row_no))) AS product_id, product_name, unit_price
FROM clean_inventory
GROUP BY product_name, unit_price
