-- uses: clean_expenses
SELECT file_id, row_no, run_date, branch_id, expense_name, transaction_ts, payment, count(*) OVER expense AS n_runs
FROM clean_expenses
WINDOW expense AS (PARTITION BY branch_id, expense_name, transaction_ts, payment, particulars, transacted_by, receipt)
QUALIFY run_date = min(run_date) OVER expense
