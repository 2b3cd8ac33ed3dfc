-- uses: named_expense_facts
SELECT CASE grouping(cal_year, cal_month, expense_name) WHEN 0 THEN 'type' WHEN 1 THEN 'month' WHEN 3 THEN 'year' ELSE 'all' END
           AS grain,
       cal_year, cal_month, expense_name, count(*) AS n_facts, sum(amount_spent) AS total_spent
FROM (SELECT * REPLACE (coalesce(expense_name, '(unknown)') AS expense_name) FROM named_expense_facts)
GROUP BY ROLLUP (cal_year, cal_month, expense_name)
HAVING count(*) > 0
