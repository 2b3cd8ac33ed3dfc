-- uses: stock_levels
SELECT date_id, branch_id, count(*) AS n_products, count(*) FILTER (stock_level = 0) AS n_out_of_stock,
       count(*) - count(price) AS n_unpriced, try_cast(sum(stock_level) AS BIGINT) AS total_units,
       coalesce(sum(stock_level * price), 0) AS stock_value
FROM stock_levels
GROUP BY ALL
