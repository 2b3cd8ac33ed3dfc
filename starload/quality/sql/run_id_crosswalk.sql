-- uses: clean_inventory, lasting_product_ids
WITH numbered AS (
    SELECT run_date, row_number() OVER (PARTITION BY run_date ORDER BY min((file_id, row_no))) AS run_product_id,
           product_name, unit_price, count(*) AS n_facts
    FROM clean_inventory
    GROUP BY run_date, product_name, unit_price
)
SELECT run_date, run_product_id, product_name, unit_price, product_id, n_facts,
       CASE WHEN EXISTS (
                FROM stored_products AS s
                WHERE s.product_id = run_product_id AND s.product_name = n.product_name AND s.unit_price = n.unit_price
            ) THEN 'right'
            WHEN run_product_id IN (SELECT product_id FROM stored_products) THEN 'wrong'
            ELSE 'unknown'
       END AS verdict
FROM numbered AS n JOIN lasting_product_ids USING (product_name, unit_price)
