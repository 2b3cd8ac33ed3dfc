-- uses: monthly_totals, stock_valuation
WITH months AS (
    SELECT branch_id, month_start, coalesce(total_spent, 0) AS total_spent
    FROM monthly_totals
    FULL JOIN (SELECT DISTINCT branch_id, date_trunc('month', date_id)::DATE AS month_start FROM stock_valuation)
        USING (branch_id, month_start)
)
SELECT months.*, date_id AS snapshot_date, stock_value AS closing_value, total_spent / nullif(stock_value, 0) AS spend_to_stock
FROM months ASOF LEFT JOIN stock_valuation AS v ON v.branch_id = months.branch_id AND last_day(month_start) >= date_id
