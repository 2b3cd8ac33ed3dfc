-- uses: dim_product
SELECT product_id, product_name, unit_price, false AS is_new FROM stored_products
UNION ALL
SELECT (SELECT coalesce(max(product_id), 0) FROM stored_products) + row_number() OVER (ORDER BY product_id),
       product_name, unit_price, true
FROM dim_product ANTI JOIN stored_products USING (product_name, unit_price)
