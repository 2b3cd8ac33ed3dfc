-- uses: valid_counts
SELECT *
FROM valid_counts
QUALIFY row_number() OVER (PARTITION BY run_date, branch_id, product_name, unit_price ORDER BY file_id, row_no) = 1
