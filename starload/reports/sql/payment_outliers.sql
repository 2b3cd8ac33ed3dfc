-- uses: clean_expenses
SELECT file_id, row_no, branch_id, expense_name, payment, median_payment, payment / median_payment AS times_median
FROM clean_expenses
JOIN (
    SELECT expense_name, list(payment ORDER BY payment)[(count(*) + 1) // 2] AS median_payment
    FROM clean_expenses
    GROUP BY expense_name
    HAVING count(*) >= 20
) USING (expense_name)
WHERE payment > 10 * median_payment
