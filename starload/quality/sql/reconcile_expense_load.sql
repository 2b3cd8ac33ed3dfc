-- uses: expense_cells, clean_expenses
SELECT cells.run_date, cells.branch_id,
       sum(if(amount > 0, amount, 0)) AS sheet_amount,
       sum(coalesce(kept.payment, 0)) AS loaded_amount,
       sum(if(amount > 0 AND placed AND kept.payment IS NULL, amount, 0)) AS duplicate_amount,
       sum(if(amount > 0 AND NOT placed, amount, 0)) AS invalid_amount,
       sum(if(amount < 0, -amount, 0)) AS refund_amount,
       count(cells.payment) - count(amount) AS n_unreadable
FROM (SELECT *, expense_type IS NOT NULL AND transaction_ts IS NOT NULL AS placed FROM expense_cells) AS cells
LEFT JOIN clean_expenses AS kept USING (file_id, row_no)
GROUP BY ALL
