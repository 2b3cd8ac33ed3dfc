WITH verdicts AS (
    SELECT 'expense_type_missing' AS check_name,
           expense_type_id NOT IN (SELECT expense_type_id FROM stored_expense_types) AS failed
    FROM stored_expense_facts
    UNION ALL SELECT 'expense_date_missing', date_id NOT IN (SELECT date_id FROM stored_dates) FROM stored_expense_facts
    UNION ALL SELECT 'product_missing', product_id NOT IN (SELECT product_id FROM stored_products) FROM stored_inventory_facts
    UNION ALL SELECT 'inventory_date_missing', date_id NOT IN (SELECT date_id FROM stored_dates) FROM stored_inventory_facts
    UNION ALL SELECT 'snapshot_repeated', count(*) OVER (PARTITION BY date_id, branch_id, product_id) > 1
    FROM stored_inventory_facts
    UNION ALL SELECT 'type_id_repeated', count(*) OVER (PARTITION BY expense_type_id) > 1 FROM stored_expense_types
    UNION ALL SELECT 'type_repeated', count(expense_name) OVER (PARTITION BY expense_name) > 1 FROM stored_expense_types
    UNION ALL SELECT 'type_name_null', expense_name IS NULL FROM stored_expense_types
    UNION ALL SELECT 'product_id_repeated', count(*) OVER (PARTITION BY product_id) > 1 FROM stored_products
    UNION ALL SELECT 'product_repeated', count(product_name) OVER (PARTITION BY product_name, unit_price) > 1
    FROM stored_products
    UNION ALL SELECT 'product_name_null', product_name IS NULL FROM stored_products
)
SELECT check_name, count(*) AS n_checked, count(*) FILTER (failed) AS n_failed FROM verdicts GROUP BY ALL
