-- uses: clean_expenses
SELECT branch_id, date_trunc('month', date_id)::DATE AS month_start, count(*) AS n_facts,
       sum(amount_spent) AS total_spent, sum(amount_spent) FILTER (NOT is_new) AS spent_before,
       CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'restated' ELSE 'unchanged' END AS change_kind
FROM (
    SELECT branch_id, date_id, amount_spent, false AS is_new FROM stored_expense_facts
    UNION ALL
    SELECT branch_id, transaction_ts::DATE, payment, true FROM clean_expenses
)
GROUP BY branch_id, month_start
