-- uses: stock_levels
SELECT branch_id, product_id, arg_max(level, date_id) AS stock_level,
       coalesce(sum(decrease) FILTER (decrease > 0), 0)::BIGINT AS units_used,
       (max(date_id) - min(date_id))::INT AS days_observed,
       stock_level::DOUBLE * days_observed / nullif(units_used, 0) AS days_of_cover,
       max(date_id) FILTER (decrease > 0) AS last_decrease_on
FROM (
    SELECT branch_id, product_id, date_id, is_current, stock_level AS level,
           lag(stock_level) OVER (PARTITION BY branch_id, product_id ORDER BY date_id) - stock_level AS decrease
    FROM stock_levels
)
GROUP BY branch_id, product_id
HAVING bool_or(is_current)
