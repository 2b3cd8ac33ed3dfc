-- uses: fact_expense, dim_expense_type
SELECT branch_id, year(date_id)::INT AS cal_year, month(date_id)::INT AS cal_month, expense_name,
       count(*) AS n_expenses, sum(amount_spent) AS total_spent
FROM fact_expense JOIN dim_expense_type USING (expense_type_id)
GROUP BY ALL
