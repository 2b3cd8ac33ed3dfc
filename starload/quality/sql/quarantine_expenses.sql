-- uses: screened_expenses
SELECT file_id, row_no, branch_id, reason, NULL::BIGINT AS kept_file_id, NULL::BIGINT AS kept_row_no
FROM screened_expenses
WHERE reason IS NOT NULL
UNION ALL
SELECT file_id, row_no, branch_id, 'duplicate', first(file_id) OVER copies, first(row_no) OVER copies
FROM screened_expenses
WHERE reason IS NULL
WINDOW copies AS (
    PARTITION BY run_date, branch_id, expense_name, transaction_ts, payment, particulars, transacted_by, receipt
    ORDER BY file_id, row_no
)
QUALIFY row_number() OVER copies > 1
