-- uses: clean_expenses
SELECT file_id, row_no, branch_id, expense_name, payment,
       lag(file_id) OVER alike AS earlier_file_id, lag(row_no) OVER alike AS earlier_row_no,
       (transaction_ts::DATE - lag(transaction_ts::DATE) OVER alike)::INT AS gap_days,
       run_date = lag(run_date) OVER alike AS same_run
FROM clean_expenses
WINDOW alike AS (PARTITION BY branch_id, expense_name, payment ORDER BY transaction_ts, run_date, file_id, row_no)
QUALIFY gap_days <= 3
