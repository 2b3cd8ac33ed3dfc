SELECT date_trunc('month', date_id)::DATE AS month_start, count(*) AS n_facts, count(DISTINCT branch_id) AS n_branches,
       min(date_id) AS first_date, max(date_id) AS last_date, sum(amount_spent) AS total_spent
FROM stored_expense_facts
GROUP BY ALL
