-- uses: merge_expense_types, merge_products, merge_dates
SELECT *, rows_before + rows_inserted AS rows_after
FROM (
    SELECT 'dim_expense_type' AS table_name, (SELECT count(*) FROM stored_expense_types) AS rows_before,
           (SELECT count(*) FROM dim_expense_type) AS rows_offered,
           (SELECT count(*) FROM merge_expense_types WHERE is_new) AS rows_inserted
    UNION ALL
    SELECT 'dim_product', (SELECT count(*) FROM stored_products), (SELECT count(*) FROM dim_product),
           (SELECT count(*) FROM merge_products WHERE is_new)
    UNION ALL
    SELECT 'dim_time', (SELECT count(*) FROM stored_dates), (SELECT count(*) FROM dim_time),
           (SELECT count(*) FROM merge_dates WHERE added_by <> 'stored')
    UNION ALL
    SELECT 'fact_expense', (SELECT count(*) FROM stored_expense_facts), count(*), count(*) FROM clean_expenses
    UNION ALL
    SELECT 'fact_inventory', (SELECT count(*) FROM stored_inventory_facts), count(*), count(*) FROM clean_inventory
)
