-- uses: clean_expenses, dim_expense_type
SELECT transaction_ts::DATE AS date_id, branch_id, expense_type_id, payment AS amount_spent
FROM clean_expenses JOIN dim_expense_type USING (expense_name)
