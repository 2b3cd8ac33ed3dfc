-- uses: screened_expenses, clean_expenses, valid_counts, clean_inventory
SELECT 'expense' AS feed, raw.run_date, count(DISTINCT file_id) AS n_files, count(*) AS rows_extracted,
       count(*) - count(reason) AS rows_valid, rows_valid - count(kept.row_no) AS duplicates_removed,
       count(kept.row_no) AS rows_kept, count(DISTINCT kept.expense_name) AS n_members,
       count(DISTINCT kept.transaction_ts::DATE) AS n_dates
FROM screened_expenses AS raw LEFT JOIN clean_expenses AS kept USING (file_id, row_no)
GROUP BY raw.run_date
UNION ALL
SELECT 'inventory', raw.run_date, count(DISTINCT file_id), count(*), count(valid.row_no),
       count(valid.row_no) - count(kept.row_no), count(kept.row_no),
       count(DISTINCT (kept.product_name, kept.unit_price)) FILTER (kept.row_no IS NOT NULL), count(DISTINCT kept.run_date)
FROM inventory_rows AS raw
LEFT JOIN valid_counts AS valid USING (file_id, row_no)
LEFT JOIN clean_inventory AS kept USING (file_id, row_no)
GROUP BY raw.run_date
