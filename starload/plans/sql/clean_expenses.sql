-- uses: screened_expenses
SELECT * EXCLUDE (reason)
FROM screened_expenses
WHERE reason IS NULL
QUALIFY row_number() OVER (
    PARTITION BY run_date, branch_id, expense_name, transaction_ts, payment, particulars, transacted_by, receipt
    ORDER BY file_id, row_no
) = 1
