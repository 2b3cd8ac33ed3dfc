-- uses: load_new_expenses_only
SELECT branch_id, count(*) AS n_expenses, count(*) FILTER (delay < 0) AS n_future,
       count(*) FILTER (delay BETWEEN 0 AND 7) AS n_within_week, count(*) FILTER (delay BETWEEN 8 AND 31) AS n_within_month,
       count(*) FILTER (delay > 31) AS n_older, list(delay ORDER BY delay)[(count(*) + 1) // 2]::INT AS median_delay,
       sum(if(delay > 7, payment, 0)) AS late_amount
FROM (SELECT *, run_date - transaction_ts::DATE AS delay FROM load_new_expenses_only)
GROUP BY branch_id
