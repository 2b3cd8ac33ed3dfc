-- uses: clean_expenses
SELECT branch_id, transacted_by, count(*) AS n_expenses, sum(payment) AS total_spent, max(payment) AS largest_payment,
       count(*) - count(receipt) AS n_without_receipt,
       sum(payment) / sum(sum(payment)) OVER (PARTITION BY branch_id) AS branch_share
FROM clean_expenses
GROUP BY branch_id, transacted_by
