SELECT *, year(date_id)::INT AS cal_year, month(date_id)::INT AS cal_month,
       (SELECT min(expense_name) FROM stored_expense_types AS t WHERE t.expense_type_id = f.expense_type_id) AS expense_name
FROM stored_expense_facts AS f
