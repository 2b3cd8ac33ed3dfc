-- uses: named_expense_facts
SELECT branch_id, cal_year,
       row_number() OVER (PARTITION BY branch_id, cal_year ORDER BY round(sum(amount_spent), 2) DESC, expense_type_id)::INT
           AS spend_rank,
       expense_type_id, expense_name, sum(amount_spent) AS total_spent,
       sum(amount_spent) / nullif(sum(sum(amount_spent)) OVER (PARTITION BY branch_id, cal_year), 0) AS spend_share
FROM named_expense_facts
GROUP BY branch_id, cal_year, expense_type_id, expense_name
QUALIFY spend_rank <= 3
