-- uses: valid_counts
SELECT run_date, branch_id, product_name, unit_price, count(*) AS n_rows,
       first(stock_level ORDER BY file_id, row_no) AS kept_level,
       min(stock_level) AS lowest_level, max(stock_level) AS highest_level,
       try_cast(sum(stock_level) - kept_level AS BIGINT) AS discarded_units
FROM valid_counts
GROUP BY run_date, branch_id, product_name, unit_price
HAVING count(DISTINCT stock_level) > 1
