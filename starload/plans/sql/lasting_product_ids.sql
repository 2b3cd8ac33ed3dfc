-- uses: merge_products
SELECT product_name, unit_price, min(product_id) AS product_id FROM merge_products GROUP BY ALL
