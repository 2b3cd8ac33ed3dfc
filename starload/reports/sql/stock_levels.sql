-- One row per date, branch and product, with the number of the branch's snapshot and the product's price.
SELECT date_id, branch_id, product_id, max(stock_level) AS stock_level,
       dense_rank() OVER (PARTITION BY branch_id ORDER BY date_id) AS snapshot_no,
       date_id = max(date_id) OVER (PARTITION BY branch_id) AS is_current,
       (SELECT min(unit_price) FROM stored_products AS p WHERE p.product_id = f.product_id) AS price
FROM stored_inventory_facts AS f
GROUP BY date_id, branch_id, product_id
