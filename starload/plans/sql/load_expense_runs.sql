-- uses: clean_expenses
WITH arrivals AS (
    SELECT run_date, expense_name, transaction_ts::DATE AS day,
           run_date = min(run_date) OVER (PARTITION BY expense_name)
               AND NOT EXISTS (FROM stored_expense_types AS s WHERE s.expense_name = e.expense_name) AS new_type,
           run_date = min(run_date) OVER (PARTITION BY transaction_ts::DATE)
               AND transaction_ts::DATE NOT IN (SELECT date_id FROM stored_dates) AS new_day
    FROM clean_expenses AS e
)
SELECT run_date,
       count(DISTINCT expense_name) AS types_staged,
       count(DISTINCT expense_name) FILTER (new_type) AS types_inserted,
       count(DISTINCT day) AS dates_staged,
       count(DISTINCT day) FILTER (new_day) AS dates_inserted,
       count(day) AS facts_appended,
       (SELECT coalesce(max(expense_type_id), 0) FROM stored_expense_types)
           + sum(types_inserted) OVER (ORDER BY run_date)::BIGINT AS highest_type_id
FROM (SELECT DISTINCT run_date FROM expense_rows) LEFT JOIN arrivals USING (run_date)
GROUP BY run_date
