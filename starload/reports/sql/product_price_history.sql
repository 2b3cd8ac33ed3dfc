-- uses: clean_inventory
WITH listed AS (
    SELECT branch_id, product_name, run_date, first(unit_price ORDER BY file_id, row_no) AS price
    FROM clean_inventory
    GROUP BY ALL
),
periods AS (
    SELECT *, count_if(changed) OVER (PARTITION BY branch_id, product_name ORDER BY run_date) AS period
    FROM (
        SELECT *, price IS DISTINCT FROM lag(price) OVER (PARTITION BY branch_id, product_name ORDER BY run_date) AS changed
        FROM listed
    )
)
SELECT branch_id, product_name, min(run_date) AS valid_from, lead(min(run_date)) OVER in_turn AS valid_to,
       price AS unit_price, lag(price) OVER in_turn AS previous_price, count(*) AS n_snapshots
FROM periods
GROUP BY branch_id, product_name, period, price
WINDOW in_turn AS (PARTITION BY branch_id, product_name ORDER BY period)
