-- uses: expense_cells
SELECT file_id, row_no, run_date, branch_id, expense_name, transaction_ts, amount AS payment,
       clean_particulars AS particulars, clerk AS transacted_by, receipt,
       CASE WHEN coalesce(expense_type, transaction_date, c.payment, c.particulars, c.transacted_by, receipt) IS NULL
                THEN 'blank'
            WHEN expense_type IS NULL OR transaction_date IS NULL OR c.payment IS NULL THEN 'missing_field'
            WHEN transaction_ts IS NULL THEN 'bad_date'
            WHEN amount IS NULL THEN 'bad_payment'
            WHEN amount <= 0 THEN 'not_positive'
       END AS reason
FROM expense_cells AS c
