SELECT branch_id, date_trunc('month', date_id)::DATE AS month_start, sum(amount_spent) AS total_spent
FROM stored_expense_facts
GROUP BY ALL
