-- uses: dim_expense_type
SELECT expense_type_id, expense_name, false AS is_new FROM stored_expense_types
UNION ALL
SELECT (SELECT coalesce(max(expense_type_id), 0) FROM stored_expense_types) + row_number() OVER (ORDER BY expense_type_id),
       expense_name, true
FROM dim_expense_type ANTI JOIN stored_expense_types USING (expense_name)
