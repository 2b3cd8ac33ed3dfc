-- uses: expense_cells
SELECT file_id, row_no, transaction_ts, transaction_ts::DATE AS date_id FROM expense_cells
