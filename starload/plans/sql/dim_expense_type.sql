-- uses: clean_expenses
SELECT row_number() OVER (ORDER BY min((run_date, file_id, row_no))) AS expense_type_id, expense_name
FROM clean_expenses
GROUP BY expense_name
