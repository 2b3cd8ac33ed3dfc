-- uses: expense_cells
SELECT file_id, row_no, expense_name, clean_particulars AS particulars, clerk AS transacted_by FROM expense_cells
